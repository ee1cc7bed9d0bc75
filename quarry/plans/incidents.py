"""Jobs over crowd-reported incidents.

Input: ``incidents(incident_id, title, incident_date, received_at, latitude,
longitude, category, verified)``; a repeated ``incident_id`` is a copy.
Category tags are parsed per row; vocabularies and counts are aggregates over
the exploded tags, so no per-incident list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.tags import split_tags, tag_code, tag_codes, tag_label
from quarry.operators.ranking import global_rank
from quarry.session import checkpointed
from quarry.sources.tables import read_table

# Map box of the study area: latitude and longitude bounds, both strict.
BOX = {"lat_min": 18.0, "lat_max": 20.0, "lon_min": -75.0, "lon_max": -70.0}


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident: a repeated ``incident_id`` is a copy."""
    return read_table(spark, root, "incidents").dropDuplicates(["incident_id"])


def in_box(df: DataFrame, box: dict = BOX) -> DataFrame:
    """Incidents strictly inside the box with a category (NULL coordinates fail)."""
    return df.where((F.col("latitude") > box["lat_min"]) & (F.col("latitude") < box["lat_max"])
                    & (F.col("longitude") > box["lon_min"]) & (F.col("longitude") < box["lon_max"])
                    & F.col("category").isNotNull())


def distinct_tags(df: DataFrame) -> DataFrame:
    return df.select(F.explode(split_tags(F.col("category"))).alias("tag")).distinct()


def category_dictionary(df: DataFrame) -> DataFrame:
    """Code to English label; per code the label of the tag that sorts last."""
    tags = distinct_tags(in_box(df))
    return (tags.groupBy(tag_code(F.col("tag")).alias("code"))
            .agg(F.max_by(tag_label(F.col("tag")), F.col("tag")).alias("label")))


def incident_category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Category dictionary of the incidents inside the map box."""
    return category_dictionary(read_table(spark, root, "incidents"))  # copies add no tag


_TAGS_SQL = r"""
i AS (SELECT DISTINCT ON (incident_id) * FROM incidents),
box AS (SELECT * FROM i WHERE latitude > 18 AND latitude < 20 AND longitude > -75 AND longitude < -70
        AND category IS NOT NULL),
t AS (SELECT incident_id, verified, incident_date,
             regexp_replace(p, '^\s+|\s+$', '', 'g') AS tag FROM i, unnest(string_split(category, ',')) AS u(p)),
bt AS (SELECT incident_id, regexp_replace(p, '^\s+|\s+$', '', 'g') AS tag
       FROM box, unnest(string_split(category, ',')) AS u(p)),
ct AS (SELECT *, regexp_replace(split_part(tag, '.', 1), '^\s+|\s+$', '', 'g') AS code,
              CASE WHEN strpos(tag, '.') > 0 THEN substring(tag, strpos(tag, '.') + 1) END AS rest
       FROM t WHERE tag <> ''),
cb AS (SELECT *, regexp_replace(split_part(tag, '.', 1), '^\s+|\s+$', '', 'g') AS code,
              CASE WHEN strpos(tag, '.') > 0 THEN substring(tag, strpos(tag, '.') + 1) END AS rest
       FROM bt WHERE tag <> '')
"""

INCIDENT_CATEGORY_DICTIONARY_SQL = "WITH " + _TAGS_SQL + r""",
d AS (SELECT DISTINCT tag, code, regexp_replace(
        CASE WHEN strpos(rest, ' | ') > 0 THEN substring(rest, strpos(rest, ' | ') + 3) ELSE rest END,
        '^\s+|\s+$', '', 'g') AS label FROM cb)
SELECT code, arg_max(label, tag) AS label FROM d GROUP BY code
"""


def tag_vocabulary(df: DataFrame) -> DataFrame:
    """Distinct tags of the incidents in the box, ranked in code-point order."""
    ranked = global_rank(distinct_tags(in_box(df)), [F.col("tag").asc()])
    return ranked.select("tag", F.col("rank").cast("int"))


def incident_tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted tag vocabulary of the incidents inside the map box."""
    return tag_vocabulary(read_table(spark, root, "incidents"))  # copies add no tag


INCIDENT_TAG_VOCABULARY_SQL = "WITH " + _TAGS_SQL + r"""
SELECT tag, CAST(row_number() OVER (ORDER BY tag COLLATE "C") AS INTEGER) AS rank
FROM (SELECT DISTINCT tag FROM cb)
"""


def category_indicators(df: DataFrame) -> DataFrame:
    """Long-form 0/1 indicator per (incident in the box, code found in the box).

    Every pair is part of the result, whatever the number of codes.
    """
    kept = in_box(df).select("incident_id", tag_codes(F.col("category")).alias("_q_codes"))
    codes = checkpointed(kept.select(F.explode("_q_codes").alias("_q_c")).distinct())
    return (kept.crossJoin(codes.withColumnRenamed("_q_c", "code"))
            .select("incident_id", "code", F.array_contains("_q_codes", F.col("code")).cast("int").alias("present")))


def incident_category_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Per incident in the box, a 0/1 flag for every category code."""
    return category_indicators(incidents(spark, root))


INCIDENT_CATEGORY_INDICATORS_SQL = "WITH " + _TAGS_SQL + r""",
codes AS (SELECT DISTINCT code FROM cb),
ids AS (SELECT DISTINCT incident_id FROM box)
SELECT ids.incident_id, codes.code,
       CAST(EXISTS (SELECT 1 FROM cb WHERE cb.incident_id = ids.incident_id AND cb.code = codes.code) AS INTEGER) AS present
FROM ids, codes
"""


def _incident_codes(df: DataFrame) -> DataFrame:
    return df.select("incident_id", "verified", "incident_date",
                     F.explode(tag_codes(F.col("category"))).alias("code"))


def counts_by_code(df: DataFrame) -> DataFrame:
    """Incidents with at least one tag of each code, anywhere."""
    return _incident_codes(df).groupBy("code").agg(F.count(F.lit(1)).alias("incidents"))


def incident_counts_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Number of incidents under each category code."""
    return counts_by_code(incidents(spark, root))


INCIDENT_COUNTS_BY_CODE_SQL = "WITH " + _TAGS_SQL + r"""
SELECT code, count(DISTINCT incident_id) AS incidents FROM ct GROUP BY code
"""


def verified_share(df: DataFrame) -> DataFrame:
    """Per code: incidents, verified incidents and their share."""
    return (_incident_codes(df).groupBy("code")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count(F.when(F.col("verified"), True)).alias("verified"))
            .withColumn("share", F.col("verified") / F.col("incidents")))


def incident_verified_share(spark: SparkSession, root: str) -> DataFrame:
    """Verified share of the incidents under each category code."""
    return verified_share(incidents(spark, root))


INCIDENT_VERIFIED_SHARE_SQL = "WITH " + _TAGS_SQL + r""",
x AS (SELECT DISTINCT incident_id, code, verified FROM ct)
SELECT code, count(*) AS incidents, count(*) FILTER (WHERE verified) AS verified,
       count(*) FILTER (WHERE verified) / count(*) AS share
FROM x GROUP BY code
"""


def report_delay(df: DataFrame) -> DataFrame:
    """Delay from occurrence to receipt in whole seconds, split with floor division."""
    def of_day(t):  # read off the clock, so that no time zone comes in
        return (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000 + (
            F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")

    happened, received = F.col("incident_date"), F.col("received_at")
    micros = (F.datediff(received, happened).cast("long") * 86_400_000_000) + of_day(received) - of_day(happened)
    secs = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")

    def floor_div(a, b):
        return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")

    rem = F.pmod(F.col("delay_seconds"), F.lit(86400))
    return (df.select("incident_id", secs.alias("delay_seconds"))
            .select("incident_id", "delay_seconds",
                    floor_div(F.col("delay_seconds"), 86400).alias("days"),
                    floor_div(rem, 3600).cast("int").alias("hours"),
                    floor_div(F.pmod(rem, F.lit(3600)), 60).cast("int").alias("minutes"),
                    F.pmod(rem, F.lit(60)).cast("int").alias("seconds")))


def incident_report_delay(spark: SparkSession, root: str) -> DataFrame:
    """Reporting delay of every incident."""
    return report_delay(incidents(spark, root))


INCIDENT_REPORT_DELAY_SQL = r"""
WITH i AS (SELECT DISTINCT ON (incident_id) * FROM incidents),
d AS (SELECT incident_id, epoch_us(received_at) - epoch_us(incident_date) AS us FROM i),
s AS (SELECT incident_id, CAST((us - (((us % 1000000) + 1000000) % 1000000)) // 1000000 AS BIGINT) AS delay_seconds FROM d)
SELECT incident_id, delay_seconds,
       CAST(floor(delay_seconds / 86400) AS BIGINT) AS days,
       CAST(floor((((delay_seconds % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hours,
       CAST(floor(((((delay_seconds % 86400) + 86400) % 86400) % 3600) / 60) AS INTEGER) AS minutes,
       CAST((((delay_seconds % 86400) + 86400) % 86400) % 60 AS INTEGER) AS seconds
FROM s
"""


def daily_code_counts(df: DataFrame) -> DataFrame:
    """Distinct incidents per (day of occurrence, code)."""
    return (_incident_codes(df).groupBy(F.to_date("incident_date").alias("incident_day"), "code")
            .agg(F.count(F.lit(1)).alias("incidents")))


INCIDENT_CODE_COUNTS_SQL = "WITH " + _TAGS_SQL + r"""
SELECT CAST(incident_date AS DATE) AS incident_day, code, count(DISTINCT incident_id) AS incidents
FROM ct GROUP BY ALL
"""


def hotspots(df: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Incidents inside the map box per category code and map cell, ranked within the code.

    A cell is named by its south-west corner.  An incident counts once per code,
    whatever its number of tags.
    """
    def corner(degrees: str):
        return F.floor(F.col(degrees) * cells_per_degree) / F.lit(float(cells_per_degree))

    tagged = in_box(df).select(corner("latitude").alias("south"), corner("longitude").alias("west"),
                               F.explode(F.array_distinct(tag_codes(F.col("category")))).alias("code"))
    counts = tagged.groupBy("code", "south", "west").agg(F.count(F.lit(1)).alias("incidents"))
    return counts.withColumn("cell_rank", F.rank().over(Window.partitionBy("code").orderBy(F.desc("incidents"))))


def incident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Where each kind of incident piles up, by quarter degree."""
    return hotspots(incidents(spark, root))


INCIDENT_HOTSPOTS_SQL = "WITH " + _TAGS_SQL + r""",
c AS (SELECT DISTINCT incident_id, regexp_replace(split_part(tag, '.', 1), '^\s+|\s+$', '', 'g') AS code FROM bt WHERE tag <> ''),
n AS (SELECT code, floor(latitude * 4) / 4 AS south, floor(longitude * 4) / 4 AS west, count(*) AS incidents
      FROM c JOIN box USING (incident_id) GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY code ORDER BY incidents DESC) AS INTEGER) AS cell_rank FROM n
"""
