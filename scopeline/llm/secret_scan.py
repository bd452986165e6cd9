"""Secret detection and redaction in a single pass without a shuffle.

A few regex patterns are reported without validation. Other long base64 and hex strings are treated as
candidates: they are decoded and reported only if they parse as, or contain, a private key or signed token.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.llm.blocks import map_texts
from scopeline.llm.key_formats import from_base64, is_signed_token, private_key_kind

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERN_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Prefilter: every candidate below contains a match for this pattern.
_ENCODED_RUN = r"[A-Za-z0-9+/_-]{40}|-----BEGIN "
# In order of precedence: PEM block, JWT-style token, multiline base64, single-line base64 and hex.
_CANDIDATES = [
    re.compile(pattern, re.ASCII)
    for pattern in (
        r"-----BEGIN [A-Z0-9 ]++-----(?P<base64>[A-Za-z0-9+/=\s\\]++)-----END [A-Z0-9 ]++-----",
        r"(?<![\w-])(?P<token>e[\w-]{10,}+\.[\w-]*+\.[\w-]{40,}+)",
        r"(?P<base64>[A-Za-z0-9+/]{60,}+(?:\r?\n[A-Za-z0-9+/]{60,}+)*+(?:\r?\n[A-Za-z0-9+/]++)?={0,2})",
        r"(?P<base64>[\w+/-]{44,}+={0,2})",
        r"(?P<hex>[0-9A-Fa-f]{64,}+)",
    )
]
# Line breaks and indentation, including JSON-escaped line breaks.
_WHITESPACE_PATTERN = re.compile(r"\\+[nr]|[\s\\]")


def _find_pattern_spans(
    kind: str, text: str, whole_matches: bool
) -> Iterator[tuple[str, int, int]]:
    pattern, min_length = PATTERN_KINDS[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        start, end = match.span(match.lastindex)
        if end - start >= min_length:
            yield kind, match.start() if whole_matches else start, end


def _classify_candidate(
    candidate: re.Match, cache: dict[bytes, str | None]
) -> str | None:
    """Return the candidate's secret kind, or ``None`` if it is not a secret.

    ``cache`` avoids rechecking the same bytes, which would double the work at each level of nested encoding.
    """
    encoding = candidate.lastgroup
    text = candidate[candidate.lastgroup]
    if encoding == "token":
        return "signed_token" if is_signed_token(text) else None
    try:
        data = (
            bytes.fromhex(text)
            if encoding == "hex"
            else from_base64(_WHITESPACE_PATTERN.sub("", text))
        )
        if data not in cache:
            cache[data] = private_key_kind(data) or next(
                (span[0] for span in _find_validated_spans(data.decode())), None
            )
    except ValueError:
        return None
    return cache[data]


def _find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    is_matched, cache = np.zeros(len(text), bool), {}
    for pattern in _CANDIDATES:
        for candidate in pattern.finditer(text):
            start, end = candidate.span()
            if not is_matched[start:end].any() and (
                kind := _classify_candidate(candidate, cache)
            ):
                is_matched[start:end] = True
                yield kind, start, end


def _find_secret_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[tuple[str, int, int]]]:
    def prefilter_texts(pattern: str) -> Iterator[tuple[int, str]]:
        """Return matching (row index, text) pairs. Arrow's regex engine drops most texts before they reach Python."""
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return zip(rows.to_pylist(), texts.take(rows).to_pylist(), strict=True)

    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in PATTERN_KINDS.items():
        for row, text in prefilter_texts(pattern):
            spans_by_row[row] += _find_pattern_spans(kind, text, whole_matches)
    for row, text in prefilter_texts(_ENCODED_RUN):
        spans_by_row[row] += _find_validated_spans(text)
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def find_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``kind``, ``start``, ``end``) for each row.

    Positions are zero-based code point offsets, with ``end`` exclusive. An assignment's span covers
    its value, or with ``whole_matches`` starts at its keyword, such as ``password``. Spans of
    different kinds may overlap; they are sorted by start, then in ``PATTERN_KINDS`` order, with
    validated keys and tokens last. Null or empty text produces an empty array.
    """
    schema = "secrets array<struct<kind string, start long, end long>>"
    return map_texts(
        docs, lambda texts: [_find_secret_spans(texts, whole_matches)], schema
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace each secret or group of overlapping secrets with ``placeholder``. Null text stays null."""

    def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> Sequence:
        return [
            [
                redact_text(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(_find_secret_spans(texts))
            ]
        ]

    rows = map_texts(
        docs, redact_batch, "redacted string", [F.struct("*").alias("row")]
    )
    return rows.select(
        F.col("row").withField("text", F.coalesce("redacted", "row.text")).alias("row")
    ).select("row.*")
