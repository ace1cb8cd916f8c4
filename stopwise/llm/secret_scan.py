"""Detect credentials in text using known patterns and a compression-based novelty score near sensitive keywords."""

import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stopwise.llm.words import iter_batch_slices

SECRET_KINDS = ("assign", "access", "hex", "novel")
MIN_SECRET_CHARS = 12
MIN_NOVELTY = 0.7

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Text that typically precedes a secret: a sensitive keyword, or the username in a URL.
_KEYWORD_PATTERN = r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|cookie)|://[A-Za-z0-9_.-]{1,64}:"
_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_SECRET_CHARS},}}={{0,2}}"
# Values that may contain any punctuation: quoted after an assignment, quoted without spaces, or unquoted.
_VALUE_PATTERN = (
    r"""[:=]\s*(["'`])(?P<assigned>(?:\\.|(?!\1)[^\\\n])*)\1"""
    r"""|(["'`])(?![:=,])(?P<quoted>(?:(?!\3)\S)*)\3"""
    r"""|[\w.-]+(?=[:=])|(?P<bare>[^\s"'`:=](?:[^\s"'`]*[^\s"'`.,;:=])?)"""
)
# Distinguishes an unquoted value from a code expression.
_DIGIT_OR_SYMBOL_PATTERN = r"[0-9!#$%&*?@^~]"
# Line endings that indicate the value continues on the following lines.
_CONTINUATION_SUFFIXES = tuple(":=|>([{\\") + ("|-", ">-", '"""', "'''")
_PEM_HEADER_PATTERN = r"-----BEGIN [A-Z0-9 ]*KEY[A-Z ]*-----"
_NEXT_LINE_PATTERN = r"\s*\n([ \t]*)(\S[^\n]*)"
_CONTEXT_CHARS = 256
_COMPRESSION_LEVEL = 19

# Words commonly found in code and configuration identifiers.
_IDENTIFIER_PARTS = """
    access account admin api application auth backend bucket cache certificate client config connection context
    credentials current data database default development encryption endpoint environment example factory file get
    handler header here key load local manager name password path placeholder private production provider public
    refresh request response secret server service session settings storage store string test token user value your
""".split()


def common_identifiers() -> list[str]:
    """Return a sample of common two-word identifiers in snake_case, UPPER_CASE and camelCase."""
    pairs = [
        pair
        for index, pair in enumerate(permutations(_IDENTIFIER_PARTS, 2))
        if index % 7 == 0
    ]
    snake_case = [f"{first}_{second}" for first, second in pairs]
    return [
        *snake_case,
        *(name.upper() for name in snake_case),
        *(first + second.title() for first, second in pairs),
    ]


class _SecretScanner:
    """Per-task scanner that holds the compiled regexes and a dictionary-based Zstandard compressor."""

    def __init__(self, identifiers: bytes, min_novelty: float):
        self._shapes = {
            kind: (re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        }
        self._cue = re.compile(_KEYWORD_PATTERN, re.ASCII)
        self._candidate = re.compile(_CANDIDATE_PATTERN)
        self._value = re.compile(_VALUE_PATTERN)
        self._digit_or_symbol = re.compile(_DIGIT_OR_SYMBOL_PATTERN)
        self._key_block = re.compile(_PEM_HEADER_PATTERN)
        self._next_line = re.compile(_NEXT_LINE_PATTERN)
        dictionary = zstandard.ZstdCompressionDict(
            identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress
        self._min_novelty = min_novelty

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds to its context, ignoring copies of the span."""
        candidate = text[start:end]
        contexts = (
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + _CONTEXT_CHARS],
        )
        before, after = (context.replace(candidate, "") for context in contexts)
        size_with, size_without = (
            len(self._compress((before + middle + after).encode()))
            for middle in (candidate, "")
        )
        return (size_with - size_without) / len(candidate)

    def _reach(self, text: str, start: int, end: int) -> int:
        """Return the end offset of the scope of the keyword on line ``text[start:end]``, including continuations."""
        line = text[start:end]
        if (pem_header := self._key_block.search(line)) and "-----END" not in line[
            pem_header.end() :
        ]:
            footer_start = text.find("-----END", end)
            return footer_start if footer_start >= 0 else len(text)
        opens_block = line.rstrip().endswith(_CONTINUATION_SUFFIXES)
        base_indent = len(line) - len(line.lstrip())
        line_end = end
        while next_line := self._next_line.match(text, end):
            indent, content = next_line.groups()
            is_continuation = opens_block and (
                end == line_end or len(indent) > base_indent or content.startswith("- ")
            )
            if not is_continuation and len(content.split(maxsplit=1)) > 1:
                break
            end = next_line.end()
        return end

    def _cued(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (line start, keyword end, scope end) offsets for each region where a secret is expected."""
        pos = 0
        while keyword := self._cue.search(text, pos):
            start = text.rfind("\n", 0, keyword.start()) + 1
            end = text.find("\n", keyword.end())
            end = end if end >= 0 else len(text)
            scope_end = self._reach(text, start, end)
            yield start, keyword.end(), scope_end
            # Rescan the last line of the scope, since a keyword there may extend past it.
            pos = max(end, text.rfind("\n", start, scope_end))

    def _candidates(self, text: str) -> list[tuple[int, int]]:
        """Return the spans of tokens, quoted values and unquoted values with punctuation in a keyword's scope."""
        spans = set()
        for start, keyword_end, end in self._cued(text):
            spans.update(
                token.span()
                for token in self._candidate.finditer(text, start, end)
                if token.start() >= keyword_end
            )
            for value in self._value.finditer(text, keyword_end, end):
                if (bare := value["bare"]) and (
                    self._candidate.search(bare)
                    or not self._digit_or_symbol.search(bare)
                ):
                    continue
                if value.lastgroup and len(value[value.lastgroup]) >= MIN_SECRET_CHARS:
                    spans.add(value.span(value.lastgroup))
        return sorted(spans)

    def secrets(self, encoded: bytes) -> list[tuple[str, int, int, float]]:
        text = encoded.decode(errors="replace")
        spans = [
            (kind, *match.span(), self._novelty(text, *match.span(match.lastindex)))
            for kind, (pattern, min_length) in self._shapes.items()
            for match in pattern.finditer(text)
            if len(match[match.lastindex]) >= min_length
        ]
        candidates = (
            ("novel", *span, self._novelty(text, *span))
            for span in self._candidates(text)
        )
        spans += [span for span in candidates if span[-1] >= self._min_novelty]
        return sorted(spans, key=lambda span: span[1])


def find_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add a ``secrets`` column of suspected credential spans in each full text, sorted by start and then by kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``novelty`` score: the bytes
    per character it adds when its context is compressed with Zstandard, using a dictionary of common identifiers and
    the caller's ``identifiers``. Random strings score close to 1, while names that already appear in the surrounding
    code or the dictionary score much lower.

    Three kinds are matched by regex and always reported: an access key id (``access``), a long hexadecimal string
    (``hex``) and an assignment to a password, secret, token or API key (``assign``). An ``assign`` span covers both
    name and value but is scored on the value only. ``novel`` is any token or value, regardless of case and
    punctuation, that follows a sensitive keyword and scores at least ``min_novelty``. A keyword's scope covers the
    rest of its line, any block that line opens, standalone values on the following lines, and the body of a PEM key.
    Spans may overlap.

    Null or empty texts produce an empty array. Rows are scanned independently, with no shuffle.
    """
    dictionary = " ".join([*common_identifiers(), *identifiers]).encode()
    prefilter_pattern = "|".join(
        [_KEYWORD_PATTERN, *(pattern for pattern, _ in _SECRET_PATTERNS.values())]
    )
    spans_type = pa.list_(
        pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "novelty": pa.float64(),
            }
        )
    )

    @arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
    )
    def scan_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(dictionary, min_novelty)
        for batch in batches:
            for row_slice in iter_batch_slices(batch):
                texts = batch[row_slice].cast(pa.large_binary())
                scan_mask = pc.match_substring_regex(
                    texts, prefilter_pattern
                ).to_pylist()
                spans = (
                    scanner.secrets(text.as_py()) if should_scan else []
                    for text, should_scan in zip(texts, scan_mask)
                )
                yield pa.array(spans, spans_type)

    return docs.withColumn("secrets", scan_secrets("text"))
