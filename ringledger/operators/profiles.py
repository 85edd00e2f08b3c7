"""Profile cleaning, de-duplication and the sorted directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import clean_text, parse_birth_date, strip

_HEIGHT = r"""^([0-9]+)\s*'\s*([0-9]+)"?\s*$"""
_WEIGHT = r"^([0-9]+)\s*[lL][bB][sS]\.?$"
_REACH = r'^([0-9]+)"?$'


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Measurements to whole inches and pounds; one row per input row.

    ``5' 10"`` is 70 inches, ``155 lbs.`` is 155 pounds, ``72"`` is 72
    inches.  Patterns are anchored on the trimmed text; anything else is
    null.  Name, URL, stance and birth date pass through unchanged.
    """
    h, w, r = strip("height"), strip("weight"), strip("reach")
    feet = F.regexp_extract(h, _HEIGHT, 1).try_cast("int")
    inches = F.regexp_extract(h, _HEIGHT, 2).try_cast("int")
    return profiles.select(
        "seq", "fighter_url", "full_name",
        F.when(h.rlike(_HEIGHT), feet * 12 + inches).alias("height"),
        F.when(w.rlike(_WEIGHT), F.regexp_extract(w, _WEIGHT, 1).try_cast("int")).alias("weight"),
        F.when(r.rlike(_REACH), F.regexp_extract(r, _REACH, 1).try_cast("int")).alias("reach"),
        "stance", "date_of_birth",
    )


def dedupe_profiles(profiles: DataFrame) -> DataFrame:
    """Which stored row answers a lookup by URL and which one by name.

    By URL the latest scrape (highest ``seq``) wins; by name the first
    (lowest ``seq``).  Blank keys make no entry.  ``max_by`` / ``min_by``
    aggregate partially before the shuffle, so a popular name never lands
    whole in one task.
    """
    by_url = (profiles.select(clean_text("fighter_url").alias("lookup_key"), "seq")
              .where(F.col("lookup_key").isNotNull())
              .groupBy("lookup_key").agg(F.max("seq").alias("seq"))
              .select(F.lit("url").alias("lookup"), "lookup_key", "seq"))
    by_name = (profiles.select(clean_text("full_name").alias("lookup_key"), "seq")
               .where(F.col("lookup_key").isNotNull())
               .groupBy("lookup_key").agg(F.min("seq").alias("seq"))
               .select(F.lit("name").alias("lookup"), "lookup_key", "seq"))
    return by_url.unionByName(by_name)


def profile_attributes(profiles: DataFrame) -> DataFrame:
    """Cleaned attributes per stored row, keyed by ``seq``: birth date,
    height, reach and stance (trimmed, blank as null)."""
    return clean_profiles(profiles).select(
        "seq", "fighter_url", "full_name",
        parse_birth_date("date_of_birth").alias("dob"),
        "height", "reach", clean_text("stance").alias("stance"),
    )


def profile_lookups(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two keyed attribute tables (by trimmed URL, by trimmed name), each
    with one row per key, ready for many-to-one joins.  The latest scrape
    answers a URL and the first one a name, picked with ``max_by`` /
    ``min_by`` (partially aggregated before the shuffle)."""
    attrs = profile_attributes(profiles).select(
        "seq", clean_text("fighter_url").alias("url_key"), clean_text("full_name").alias("name_key"),
        F.struct("dob", "height", "reach", "stance").alias("p"))
    by_url = (attrs.where(F.col("url_key").isNotNull()).groupBy("url_key")
              .agg(F.max_by("p", "seq").alias("p")).select("url_key", "p.*"))
    by_name = (attrs.where(F.col("name_key").isNotNull()).groupBy("name_key")
               .agg(F.min_by("p", "seq").alias("p")).select("name_key", "p.*"))
    return by_url, by_name


def attributes_by_identity(profiles: DataFrame) -> DataFrame:
    """Attributes by what identifies a fighter in histories (``_ekey``): ``of_url``
    if it is a URL, ``of_name`` if it is a name."""
    attributes = F.struct("dob", "height", "reach", "stance")
    by_url, by_name = profile_lookups(profiles)
    both = by_url.select(F.col("url_key").alias("_ekey"), attributes.alias("of_url")).unionByName(
        by_name.select(F.col("name_key").alias("_ekey"), attributes.alias("of_name")), allowMissingColumns=True)
    return both.groupBy("_ekey").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("of_url", "of_name")])


def profile_directory(profiles: DataFrame) -> DataFrame:
    """Profiles ordered by lower-cased name (null as blank), then ``seq``,
    with a 1-based ``rank``.

    The rank comes from a global sort (range partitioned, so no single task
    holds the table) followed by per-partition offsets; see
    :func:`ringledger.operators.ordering.dense_positions`.
    """
    from ringledger.operators.ordering import dense_positions

    keyed = profiles.select(
        "seq", "fighter_url", "full_name",
        F.lower(F.coalesce(F.col("full_name"), F.lit(""))).alias("_name_key"))
    ranked = dense_positions(keyed, [F.col("_name_key"), F.col("seq")], "rank", start=1)
    return ranked.select("rank", "seq", "fighter_url", "full_name")
