"""Inference of each line's ordered stops per direction from the overlapping itineraries of its vehicles.

A stop that serves both directions has two successors, but a *leg* from one stop to the next has only one. Each
observed transition between legs therefore counts as a vote. Legs that are each other's most frequent successor and
predecessor are linked into chains, which are split at turnarounds. Every chain is then assigned a direction and a
role, and the main chains of a direction are concatenated across segments with no observations. Everything is done
with joins and aggregations, so no task ever holds a whole line.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, struct

from stopwise.functions.geo import COORDINATE_COLUMNS, distance_km
from stopwise.operators.network import select_upcoming_calls
from stopwise.operators.ordering import SkewAwareGroups, with_global_index
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import Sized, checkpoint_with_size
from stopwise.sources.workspace import checkpoint_rows

# Stops within this distance are treated as the same place, on opposite sides of a street.
SAME_PLACE_KM = 0.1
# A chain is a route rather than noise if it carries much of its line's traffic, if it has the most frequent legs
# between its stops, if it often reaches a stop that no other chain serves more, or if it is long and seen repeatedly.
IS_ROUTE_SQL = "vote_share >= 0.5 OR usual_votes >= 2 OR own_stop_votes >= 5 OR (legs >= 4 AND total >= 2 * legs)"

_LEG_KEYS = ["line_id", "leg"]
_JUMP_GROWTH_FACTOR = 4


def _places(calls_df: DataFrame, stops_df: DataFrame) -> Sized:
    """Return each served stop's latest catalogue entry and its feed name, which also covers uncatalogued stops."""
    name_variants_df = calls_df.select("naptan_id", "station_name").distinct()
    feed_names_df = name_variants_df.groupBy("naptan_id").agg(
        expr("max(trim(station_name)) AS feed_name")
    )
    latest_entry = expr(
        "max(struct(added_at, latitude, longitude, common_name)) AS entry"
    )
    enriched_df = feed_names_df.join(
        filter_valid_points(stops_df).groupBy("naptan_id").agg(latest_entry),
        "naptan_id",
        "left",
    )
    name_expr = "coalesce(entry.common_name, feed_name) AS common_name"
    return checkpoint_with_size(
        enriched_df.selectExpr(
            "naptan_id",
            name_expr,
            "entry.latitude",
            "entry.longitude",
            "upper(feed_name) AS place",
        )
    )


def _count_transition_votes(calls_df: DataFrame) -> DataFrame:
    """Count how often each ``leg`` follows each ``prior`` leg, which is null at the start of an itinerary."""
    itinerary_keys = ["line_id", "vehicle_id", "pulled_at"]
    lagged_df = SkewAwareGroups(calls_df, itinerary_keys).with_previous(
        ["time_to_station", "naptan_id"], steps=2
    )
    transitions_df = lagged_df.selectExpr(
        "line_id",
        "previous_2.naptan_id AS a",
        "previous_1.naptan_id AS b",
        "naptan_id AS c",
    )
    return (
        transitions_df.where("b != c")
        .groupBy("line_id", "a", "b", "c")
        .count()
        .selectExpr(
            "line_id",
            "IF(a != b, struct(a AS origin, b AS destination), NULL) AS prior",
            "struct(b AS origin, c AS destination) AS leg",
            "count AS votes",
        )
    )


def _flag_turnarounds(votes_df: DataFrame, places: Sized) -> DataFrame:
    """Add ``turns_back``, which is true if a transition's two legs return to the place where they started."""
    for endpoint, stop_column in (
        ("start", "prior.origin"),
        ("finish", "leg.destination"),
    ):
        lookup_df = places.join_side(
            places.rows.select(
                struct("naptan_id", "place", *COORDINATE_COLUMNS).alias(endpoint)
            )
        )
        votes_df = votes_df.join(
            lookup_df, expr(f"{stop_column} = {endpoint}.naptan_id"), "left"
        )
    endpoint_distance_km = distance_km(
        "start.latitude", "start.longitude", "finish.latitude", "finish.longitude"
    )
    is_turnaround = expr(
        "prior.origin = leg.destination OR start.place = finish.place"
    ) | (endpoint_distance_km <= SAME_PLACE_KM)
    return votes_df.withColumn("turns_back", is_turnaround.eqNullSafe(True)).drop(
        "start", "finish"
    )


def _link_legs(votes_df: DataFrame) -> DataFrame:
    """Return every leg with its vote count and its predecessor ``prior``, which is null at the head of a chain."""
    top_predecessor = expr(
        "max(IF(prior IS NULL, NULL, struct(votes, prior, turns_back))) AS likeliest"
    )
    predecessors_df = votes_df.groupBy(*_LEG_KEYS).agg(
        expr("sum(votes) AS votes"), top_predecessor
    )
    successors_df = votes_df.groupBy("line_id", "prior").agg(
        expr("max(struct(votes, leg)).leg AS favourite")
    )
    legs_df = predecessors_df.withColumn("prior", col("likeliest.prior")).join(
        successors_df, ["line_id", "prior"], "left"
    )
    return legs_df.selectExpr(
        *_LEG_KEYS,
        "votes",
        "IF(favourite = leg AND NOT likeliest.turns_back, prior, NULL) AS prior",
    )


def _jump_pointers(
    pointers_df: DataFrame, previous_df: DataFrame, span: int
) -> DataFrame:
    """Run one pointer-jumping step, extending the ``span`` legs each leg covers by those that its jump target covers."""
    jump_targets_df = previous_df.selectExpr(
        "leg_no AS jump",
        "jump AS next_jump",
        "head AS their_head",
        "depth AS their_depth",
    )
    return pointers_df.join(jump_targets_df, "jump", "left").selectExpr(
        "leg_no",
        "next_jump AS jump",
        "least(head, their_head) AS head",
        f"IF(their_head < head, their_depth + {span}, depth) AS depth",
    )


def _rank_along_chains(legs: DataFrame) -> DataFrame:
    """Add each leg's chain ``head`` and its ``depth`` from it by pointer jumping, whose span grows geometrically.

    The head is the lowest-numbered leg reachable through predecessors. Legs without a predecessor get the lowest
    numbers; a circular line has no such leg and starts at its smallest leg.
    """
    legs = with_global_index(legs, [expr("prior IS NOT NULL"), *_LEG_KEYS], "leg_no")
    predecessors_df = legs.join_side(
        legs.rows.selectExpr("line_id", "leg AS prior", "leg_no AS jump")
    )
    linked_df = legs.rows.join(predecessors_df, ["line_id", "prior"], "left")
    pointers_df = checkpoint_rows(
        linked_df.selectExpr("leg_no", "jump", "leg_no AS head", "0L AS depth")
    )
    span = 1
    while True:
        previous_df = legs.join_side(pointers_df)
        for jumps in range(1, _JUMP_GROWTH_FACTOR):
            pointers_df = _jump_pointers(pointers_df, previous_df, jumps * span)
        pointers_df = checkpoint_rows(pointers_df)
        span = span * _JUMP_GROWTH_FACTOR
        # A head can only be beyond one leg's span if it is at the very end of another's, so otherwise we have converged.
        if pointers_df.where(col("depth") == span - 1).isEmpty():
            return legs.rows.join(legs.join_side(pointers_df), "leg_no").select(
                *_LEG_KEYS, "votes", "head", "depth"
            )


def _score_chains(legs_df: DataFrame) -> DataFrame:
    """Return one row per chain with its endpoints, vote counts, its line's top chain as ``trunk``, and ``is_route``."""
    is_top_outgoing, is_top_incoming = (
        col("votes")
        == F.max("votes").over(
            Window.partitionBy("line_id", expr(f"upper(trim(leg.{endpoint}))"))
        )
        for endpoint in ("origin", "destination")
    )
    chains_df = (
        legs_df.withColumns({"best_out": is_top_outgoing, "best_in": is_top_incoming})
        .groupBy("line_id", "head")
        .agg(
            expr("count(*) AS legs"),
            expr("sum(votes) AS total"),
            expr("sum(IF(best_out AND best_in, votes, 0)) AS usual_votes"),
            expr("max(IF(best_out OR best_in, votes, 0)) AS own_stop_votes"),
            expr("min_by(leg.origin, depth) AS first_stop"),
            expr("max_by(leg.destination, depth) AS last_stop"),
        )
    )
    trunks_df = chains_df.groupBy("line_id").agg(
        expr("max(struct(total, head, legs)) AS trunk")
    )
    vote_share = expr("total / legs / (trunk.total / trunk.legs)")
    return (
        chains_df.join(trunks_df, "line_id")
        .withColumn("vote_share", vote_share)
        .withColumn("is_route", expr(IS_ROUTE_SQL))
    )


def _align_to_trunk(chains_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return each chain's mean position along the trunk (``mark``) and whether it ``opposes`` the trunk's direction.

    A stop takes the position of the trunk stop at the same place, falling back to its projection onto the line
    between the trunk's endpoints.
    """
    trunk_visits_df = visits_df.join(
        chains_df.where("head = trunk.head"), "head", "left_semi"
    )
    trunk_steps_df = trunk_visits_df.groupBy("line_id", "place").agg(
        F.min("step").alias("matched")
    )
    step_position = (
        "IF(latitude IS NULL, NULL, struct(step, latitude AS y, longitude AS x))"
    )
    endpoints_df = trunk_visits_df.groupBy("line_id").agg(
        expr(f"min({step_position}) AS a"), expr(f"max({step_position}) AS b")
    )
    dot_product = "(({y} - a.y) * (b.y - a.y) + ({x} - a.x) * (b.x - a.x) * pow(cos(radians(a.y)), 2))"
    trunk_fraction = f"try_divide({dot_product.format(y='latitude', x='longitude')}, {dot_product.format(y='b.y', x='b.x')})"
    aligned_df = visits_df.join(trunk_steps_df, ["line_id", "place"], "left").join(
        endpoints_df, "line_id"
    )
    aligned_df = aligned_df.withColumn(
        "mark",
        expr(f"coalesce(matched, a.step + {trunk_fraction} * (b.step - a.step))"),
    )
    covariance = "IF(min(matched) < max(matched), covar_pop(step, matched), covar_pop(step, mark))"
    return aligned_df.groupBy("head").agg(
        avg("mark").alias("mark"), expr(f"coalesce({covariance} < 0, false) AS opposes")
    )


def _with_directions(
    chains_df: DataFrame, legs_df: DataFrame, votes_df: DataFrame
) -> DataFrame:
    """Add ``direction``. A chain that adjoins one with more votes, without a turnaround, takes that one's direction."""
    leg_heads_df, prior_heads_df = (
        legs_df.selectExpr("line_id", f"leg AS {alias}", f"head AS {alias}_head")
        for alias in ("leg", "prior")
    )
    transitions_df = (
        votes_df.where("NOT turns_back")
        .join(leg_heads_df, _LEG_KEYS)
        .join(prior_heads_df, ["line_id", "prior"])
    )
    symmetric_pairs = (
        "stack(2, leg_head, prior_head, prior_head, leg_head) AS (head, other)"
    )
    other_chains_df = chains_df.selectExpr(
        "head AS other", "struct(total, head, opposes) AS neighbour"
    )
    adjacency_df = (
        transitions_df.where("leg_head != prior_head")
        .selectExpr(symmetric_pairs)
        .join(other_chains_df, "other")
    )
    with_neighbour_df = chains_df.join(
        adjacency_df.groupBy("head").agg(F.max("neighbour").alias("neighbour")),
        "head",
        "left",
    )
    return with_neighbour_df.selectExpr(
        *chains_df.columns,
        "1 + int(IF(neighbour.total > total, neighbour.opposes, opposes)) AS direction",
    )


def _with_roles(chains_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Add ``role``: 'noise' for non-routes, 'branch' if it leaves or joins a better route of its direction, else 'main'."""
    routes_df = chains_df.where("is_route")
    stop_keys = ["line_id", "direction", "naptan_id"]
    route_stops_df = visits_df.join(routes_df.drop("line_id"), "head").selectExpr(
        *stop_keys,
        "struct(total, head) AS other",
        "step > 0 AS enters",
        "step < legs AS leaves",
    )
    endpoints_df = routes_df.selectExpr(
        "*", "stack(2, first_stop, true, last_stop, false) AS (naptan_id, is_first)"
    )
    overlaps_df = endpoints_df.join(route_stops_df, stop_keys)
    branches_df = (
        overlaps_df.where(
            "other > struct(total, head) AND IF(is_first, leaves, enters)"
        )
        .select("head")
        .distinct()
    )
    role = "CASE WHEN NOT is_route THEN 'noise' WHEN is_fork THEN 'branch' ELSE 'main' END AS role"
    return chains_df.join(
        branches_df.withColumn("is_fork", lit(True)), "head", "left"
    ).selectExpr(*chains_df.columns, role)


def infer_line_routes(arrivals_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return one row per stop of every chain inferred from a line's itineraries, in travel order. No chain is dropped.

    ``direction`` is 1 for that of the line's top chain and 2 for the reverse. In each direction, ``route_no`` 0 has
    the ``role`` 'main' and is the route to draw; ``after_gap`` marks where it resumes after an unobserved segment.
    Higher numbers are the 'branch' and then the 'noise' chains, each by descending votes. Noise comes from skipped
    stops and misspelt ids. ``vote_share`` is the chain's sightings per leg relative to those of the line's top chain.
    """
    calls_df = select_upcoming_calls(arrivals_df).where("line_id IS NOT NULL")
    places = _places(calls_df, stops_df)
    votes_df = checkpoint_rows(
        _flag_turnarounds(_count_transition_votes(calls_df), places)
    )
    legs_df = checkpoint_rows(_rank_along_chains(_link_legs(votes_df)))

    # Every leg contributes its destination, and the first leg its origin too.
    endpoints_df = legs_df.selectExpr(
        "*", "posexplode(array(leg.origin, leg.destination)) AS (end_no, naptan_id)"
    )
    endpoints_df = endpoints_df.where("end_no = 1 OR depth = 0")
    visits_df = endpoints_df.selectExpr(
        "line_id", "head", "depth + end_no AS step", "naptan_id", "votes"
    )
    visits_df = checkpoint_rows(places.attach_to(visits_df, ["naptan_id"]))
    chains_df = checkpoint_rows(_score_chains(legs_df))
    chains_df = checkpoint_rows(
        chains_df.join(_align_to_trunk(chains_df, visits_df), "head")
    )
    chains_df = checkpoint_rows(
        _with_roles(
            checkpoint_rows(_with_directions(chains_df, legs_df, votes_df)), visits_df
        )
    )

    direction_keys = ["line_id", "direction"]
    secondary_df = SkewAwareGroups(
        chains_df.where("role != 'main'"), direction_keys
    ).with_row_numbers(["role", desc("total"), "head"], "route_no")
    routes_df = (
        chains_df.where("role = 'main'")
        .withColumn("route_no", lit(0))
        .unionByName(secondary_df)
    )
    stop_order = [expr("IF(direction = 1, mark, -mark)"), "head", "step"]
    by_route = SkewAwareGroups(
        visits_df.join(routes_df, ["line_id", "head"]), [*direction_keys, "route_no"]
    )
    return by_route.with_row_numbers(stop_order, "stop_no").selectExpr(
        *direction_keys,
        "int(route_no) AS route_no",
        "role",
        "int(stop_no) AS stop_no",
        "naptan_id",
        "common_name",
        *COORDINATE_COLUMNS,
        "step = 0 AND stop_no > 1 AS after_gap",
        "votes AS sightings",
        "vote_share",
    )
