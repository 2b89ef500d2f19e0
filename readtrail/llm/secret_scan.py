"""Detect and mask credentials in documents, including those inside nested encodings."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from readtrail.llm.corpus import sanitized_text, with_updated_n_chars
from readtrail.llm.layers import decode_layers
from readtrail.llm.workers import ship_library

MASK = "[REDACTED]"

# Patterns by secret kind. Their order breaks ties between findings with the same start offset.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_ASSIGNED_LENGTH = 6

# Encoded content that is too large to scan. It is reported and masked like a secret.
OPAQUE_KIND = "opaque"

_FINDING_KINDS = [*SECRET_PATTERNS, OPAQUE_KIND]
_FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A secret's code point span (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def _iter_secret_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_LENGTH:
                yield kind, *match.span()


def findings_in(text: str) -> list[Finding]:
    """Return the secrets in all decoded layers of a text, sorted by start, kind and end.

    Findings with the same kind and span are deduplicated, keeping the one with the fewest encodings.
    """
    findings = {}
    for layer in decode_layers(text):
        for kind, start, end in (
            [(OPAQUE_KIND, 0, 0)]
            if layer.text is None
            else _iter_secret_matches(layer.text)
        ):
            span, encodings = layer.trace(start, end)
            findings.setdefault((kind, span), Finding(kind, *span, encodings))
    return sorted(
        findings.values(), key=lambda f: (f.start, _FINDING_KINDS.index(f.kind), f.end)
    )


def mask_text(text: str, mask: str = MASK) -> str:
    """Replace each group of overlapping findings in the text with a single mask."""
    parts, cursor = [], 0
    for finding in findings_in(text):
        if finding.start >= cursor:
            parts += text[cursor : finding.start], mask
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _apply_text_udf(docs: DataFrame, func, result_type: str) -> Column:
    ship_library(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return text_udf(sanitized_text())


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings`` (a list of ``Finding``) without a shuffle.

    Findings without encodings are plaintext secrets: the leftmost non-overlapping matches of each
    kind. An assignment's span runs from its keyword to the end of its value. Null and empty texts
    have no findings. Duplicate rows and rows with a null id are all scanned.
    """
    return docs.select(
        "doc_id", _apply_text_udf(docs, findings_in, _FINDINGS_TYPE).alias("findings")
    )


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Mask secrets and update ``n_chars``, keeping all rows and columns. Null texts stay null."""
    masked_text = _apply_text_udf(docs, lambda text: mask_text(text, mask), "string")
    text = F.when(F.col("text").isNotNull(), masked_text)
    return with_updated_n_chars(docs.withColumn("text", text))
