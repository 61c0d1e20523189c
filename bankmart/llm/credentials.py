"""Secret scanning that links the parts of a credential, with built-in functions only.

A credential has up to three parts: an identifier, a secret and the endpoint that accepts them.
Strong candidates are reported wherever they stand. Weak ones, such as a user name or a URL, are
everywhere in ordinary text. They are reported only if a complementary part stands near them in the
same scope, which is a paragraph or a section of a configuration file.

Texts are read once and never shuffled; only the positions of candidates are.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.columns import named, text_or_empty
from bankmart.sources.storage import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """One kind of candidate: the leftmost, non-overlapping matches of a Java regular expression.

    Attributes:
        role: Which part of a credential a match would be.
        pattern: It must not match the empty text.
        is_strong: Whether a match is reported even without a complementary part.
        min_value: The number of a group of the pattern, and the least length that it must have.
            A match that falls short is dropped, and its text is not searched again.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    min_value: tuple[int, int] | None = None


# What stands between a setting's name and its value, and the characters of a plain value.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"

# Secrets assigned to a telling name, cloud access key ids, and long hexadecimal strings.
STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        is_strong=True,
        min_value=(2, 6),
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", is_strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", is_strong=True),
)

# Forty base64 characters, values under vaguer names, account names, URLs and host settings.
WEAK_DETECTORS = (
    Detector("blob", SECRET, r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"),
    Detector(
        "passcode",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass|pwd|pin|key|auth){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user_?name|user|login|(?:account|client|app)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
    ),
    Detector(
        "url", ENDPOINT, r"""(?<![A-Za-z])[A-Za-z][A-Za-z0-9+]{1,15}://[^\s"'<>]+"""
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:hostname|host|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]+",
    ),
)

DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A scope ends at an empty line, before a "[section]" line and before a "---" line.
SCOPE_BREAK = r"\n(?=[\x20\t\r]*\n|\[[^\]\n]{1,200}\][\x20\t\r]*\n|---[\x20\t\r]*\n)"


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its ``doc_id`` and its ``findings``, by start and then by detector.

    A finding has a ``kind``, a ``role``, ``is_strong``, its ``start`` and exclusive ``end`` in code
    points from 0, and in ``linked_to`` the starts of its complementary parts. A secret complements
    identifiers and endpoints, and they complement it, if they are in the same scope, don't overlap
    and have at most ``reach`` code points between them.

    A null or empty text has no findings. Every row is scanned on its own, whether its id is null,
    repeated or unique. No rows give no rows.
    """
    if reach < 1 or not detectors:
        raise ValueError("give at least one detector, and a positive reach")
    texts = docs.select(
        named(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    scanned = materialize(_scan_matches(texts, detectors))
    parts = materialize(_locate_candidates(scanned, detectors))
    reported = parts.join(
        _link_credential_parts(parts, reach), ["row", "detector", "start"], "left"
    ).filter(F.col("is_strong") | F.isnotnull("linked_to"))
    linked_to = F.coalesce("linked_to", F.array()).alias("linked_to")
    finding = F.struct("kind", "role", "is_strong", "start", "end", linked_to).alias(
        "finding"
    )
    in_order = F.sort_array(F.collect_list(F.struct("start", "detector", finding)))
    per_row = reported.groupBy("row").agg(in_order["finding"].alias("findings"))
    return scanned.join(per_row, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _scan_matches(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Number the rows, and list the ``matches`` of each detector and then the scope breaks.

    Every link involves a secret. So weak identifiers, weak endpoints and scopes are only looked for
    in the few texts that have a candidate for one.
    """
    searches = [*detectors, Detector("scope", "scope", SCOPE_BREAK)]
    everywhere = {
        f"found_{number}": _extract_matches(search)
        for number, search in enumerate(searches)
        if search.is_strong or search.role == SECRET
    }
    secrets = (
        f"found_{n}" for n, search in enumerate(searches) if search.role == SECRET
    )
    has_secret = reduce(or_, (F.size(found) > 0 for found in secrets), F.lit(False))
    lists = (
        (
            F.col(f"found_{n}")
            if f"found_{n}" in everywhere
            else F.when(has_secret, _extract_matches(search))
        )
        for n, search in enumerate(searches)
    )
    return texts.withColumns(
        {"row": F.monotonically_increasing_id(), **everywhere}
    ).select("row", "doc_id", F.array(*lists).alias("matches"))


def _extract_matches(detector: Detector) -> Column:
    """Each match's ``length``, the ``gap`` since the one before, and whether it ``is_valid``."""
    pattern = F.lit(detector.pattern)
    group, least = detector.min_value or (0, 0)
    pieces = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, group).alias("value"),
    )
    measured = F.transform(
        F.filter(pieces, lambda piece: piece["match"].isNotNull()),
        lambda piece: F.struct(
            F.length(piece["gap"]).alias("gap"),
            F.length(piece["match"]).alias("length"),
            (F.length(piece["value"]) >= least).alias("is_valid"),
        ),
    )
    return F.when(F.regexp_like("text", pattern), measured).otherwise(F.array())


def _locate_candidates(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """One row per valid candidate. Its position is the running total of gaps and lengths."""
    same_kind = Window.partitionBy("row", "detector").orderBy("serial")
    in_text_order = Window.partitionBy("row").orderBy("start")
    is_break = F.col("detector") == len(detectors)
    traits = (
        F.get(F.lit([getattr(one, trait) for one in detectors]), "detector").alias(
            trait
        )
        for trait in ("kind", "role", "is_strong")
    )
    return (
        scanned.select("row", F.posexplode("matches").alias("detector", "found"))
        .select("row", "detector", F.posexplode("found").alias("serial", "match"))
        .select("row", "detector", "serial", "match.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(same_kind))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(is_break).over(in_text_order))
        .filter(F.col("is_valid") & ~is_break)
        .select("row", "scope", "detector", "start", "end", *traits)
    )


def _link_credential_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The interval join: for each part that has complementary ones, their starts.

    The end of the earlier part and the start of the later one are at most ``reach`` apart, so they
    lie in the same stretch of that length or in neighbouring ones. Joining on the stretch bounds
    the partners of a part by the reach, however many candidates its scope has.
    """
    part = F.struct(
        "detector", "start", "end", (F.col("role") == SECRET).alias("is_secret")
    )
    stretch = F.floor(F.col("end") / reach)
    earlier = parts.select(
        "row",
        "scope",
        F.explode(F.array(stretch, stretch + 1)).alias("stretch"),
        part.alias("one"),
    )
    later = parts.select(
        "row",
        "scope",
        F.floor(F.col("start") / reach).alias("stretch"),
        part.alias("other"),
    )
    pairs = earlier.join(later, ["row", "scope", "stretch"]).filter(
        (F.col("other.start") - F.col("one.end")).between(0, reach)
        & (F.col("one.is_secret") != F.col("other.is_secret"))
    )
    both_ways = (
        F.struct(
            f"{own}.detector",
            f"{own}.start",
            F.col(f"{partner}.start").alias("partner"),
        )
        for own, partner in (("one", "other"), ("other", "one"))
    )
    return (
        pairs.select("row", F.inline(F.array(*both_ways)))
        .groupBy("row", "detector", "start")
        .agg(F.sort_array(F.collect_set("partner")).alias("linked_to"))
    )
