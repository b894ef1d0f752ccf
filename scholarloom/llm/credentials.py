"""Detect credentials in text, including those whose parts look harmless in isolation. Uses only built-in expressions.

Strong patterns are reported on their own. Weak ones, such as a username, an address or a random-looking string, give
too many false positives, and are reported only if an interval join finds a complementary part nearby in the same
paragraph.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    zip_with,
)

from scholarloom.functions.columns import any_of
from scholarloom.llm.columns import empty_if_null
from scholarloom.operators.partitioning import repartition_if_needed
from scholarloom.sources.workspace import materialise

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200


class Detector(NamedTuple):
    """A credential detection rule: leftmost non-overlapping matches of ``pattern`` that contain a ``check`` match."""

    kind: str
    role: str | None
    strong: bool
    pattern: str
    check: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}"
_ACCOUNT_NAME = "user(?:_?name)?|login|uid|(?:user|client|account|app|key)[_ ]?s?id"
_VALUE = "[A-Za-z0-9+/_.=-]"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        f"{_SECRET_NAME}{_VALUE}+",
        f"^{_SECRET_NAME}{_VALUE}{{6}}",
    ),
    Detector("access", IDENTIFIER, True, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, True, "[0-9a-f]{24,}"),
    Detector(
        "opaque",
        SECRET,
        False,
        r"(?<![\w+/.:%-])[\w+/-]{20,}={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "passphrase",
        SECRET,
        False,
        rf"""(?i)(?<![a-z])(?:pass|passphrase|pwd|pin){_ASSIGNMENT}[^\s"';,]{{4,}}""",
    ),
    Detector("login", SECRET, False, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAME}){_ASSIGNMENT}[\w.@-]{{3,}}",
    ),
    Detector(
        "url", ENDPOINT, False, r"""(?i)(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]+"""
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}[\w.-]++(?::\d+)?",
    ),
)
_PARAGRAPH_BREAK = Detector("break", None, False, r"\n[\t\r ]*\n")


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return the spans of all strong matches, and of weak matches that are linked to another part.

    A secret is linked to every identifier and endpoint within ``reach`` characters of it in the same paragraph.
    Returns ``doc_id``, ``kind``, ``role``, ``start`` and ``end`` (zero-based code point offsets, end exclusive),
    ``strong`` and ``linked``. The secret values never leave the task that scans the text.

    Null or empty texts and rows with a null ``doc_id`` yield no spans, duplicate rows count once, and other columns are
    ignored. Matches of different kinds may overlap. Runtime is linear in text length, regardless of the match count.
    """
    parts_df = materialise(_find_credential_parts(documents, detectors))
    is_secret = col("role") == SECRET

    def explode_bins(margin: int) -> Column:
        first, last = (
            floor(bound / max(reach, 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first, last)).alias("cell")

    probe_df = parts_df.select(
        "*", (~is_secret).alias("secret_side"), explode_bins(reach)
    )
    candidates_df = parts_df.select(
        "doc_id",
        "scope",
        is_secret.alias("secret_side"),
        explode_bins(0),
        struct("start", "end").alias("partner"),
    )
    in_range = (col("partner.start") <= col("end") + reach) & (
        col("start") <= col("partner.end") + reach
    )
    return (
        probe_df.join(candidates_df, ["doc_id", "scope", "secret_side", "cell"], "left")
        .groupBy("doc_id", "kind", "role", "start", "end", "strong")
        .agg((count_if(in_range) > 0).alias("linked"))
        .filter(col("strong") | col("linked"))
    )


def _find_credential_parts(
    documents: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return each valid match with its span and paragraph index, skipping documents with no strong or secret match."""
    prefilter_detectors = [
        detector for detector in detectors if detector.strong or detector.role == SECRET
    ]
    texts_df = repartition_if_needed(
        documents.dropna(subset="doc_id").select(
            "doc_id", empty_if_null("text").alias("text")
        )
    )
    matches_df = (
        texts_df.filter(
            any_of(
                col("text").rlike(detector.pattern) for detector in prefilter_detectors
            )
        )
        .select(
            "doc_id",
            inline(array(*map(_detector_matches, (*detectors, _PARAGRAPH_BREAK)))),
        )
        .select(
            "doc_id",
            "kind",
            "role",
            "strong",
            posexplode("matches").alias("number", "match"),
        )
        .select("doc_id", "kind", "role", "strong", "number", "match.*")
        .distinct()
    )
    end_offset = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    paragraph_index = count_if(col("role").isNull()).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        matches_df.withColumn("end", end_offset)
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", paragraph_index)
        .filter(col("valid") & col("role").isNotNull())
        .select("doc_id", "kind", "role", "start", "end", "strong", "scope")
    )


def _detector_matches(detector: Detector) -> Column:
    """Return the length and preceding gap of each of a detector's matches. Their running sum gives the offsets."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        is_valid = match.rlike(detector.check)
        return struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            is_valid.alias("valid"),
        )

    matches = regexp_extract_all("text", lit(detector.pattern), 0)
    gaps = split("text", detector.pattern)
    return struct(
        lit(detector.kind).alias("kind"),
        lit(detector.role).cast("string").alias("role"),
        lit(detector.strong).alias("strong"),
        F.filter(
            zip_with(matches, gaps, build_match_struct),
            lambda m: m["length"].isNotNull(),
        ).alias("matches"),
    )
