"""Record-level jobs: lookups, merges, parsing of packed or delimited text,
weighted scores and positional pairing.

Each function takes the DataFrames it works on and returns one; none assumes
anything about where its input came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import MONEY
from quarry.operators.ranking import global_rank
from quarry.sources.versions import read_current, replace_table


def basket_values(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Per basket: line count, exact value and the dearest item.

    ``lines(basket, item, amount)`` and ``prices(item, price)``.  The lookup is
    strict: an item missing from the price list fails the job.
    """
    priced = prices.select("item", F.col("price").cast(MONEY).alias("price"), F.lit(True).alias("_q_found"))
    joined = lines.join(priced, "item", "left")
    missing = F.raise_error(F.concat(F.lit("no price for item "), F.coalesce(F.col("item").cast("string"), F.lit("NULL"))))
    # The check is a filter, so it runs whatever columns a caller goes on to use.
    checked = joined.where(F.when(F.col("_q_found").isNull(), missing.cast("boolean")).otherwise(F.lit(True)))
    return checked.groupBy("basket").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("amount").cast(MONEY) * F.col("price")).cast(MONEY).alias("value"),
        F.max_by("item", F.struct(F.col("price"), -F.col("item"))).alias("dearest_part"),
        F.max("price").cast(MONEY).alias("dearest_price"))


def apply_updates(base: DataFrame, updates: DataFrame, key: str, name: str, price: str) -> DataFrame:
    """Merge a batch of updates into a keyed table.

    Matching keys take the update's price and keep the base name; new keys are
    inserted; the rest are unchanged.  Applying the same batch again gives the
    same prices.
    """
    b = base.select(key, F.col(name).alias("_q_bn"), F.col(price).alias("_q_bp"), F.lit(True).alias("_q_b"))
    u = updates.select(key, F.col(name).alias("_q_un"), F.col(price).alias("_q_up"), F.lit(True).alias("_q_u"))
    merged = b.join(u, key, "full_outer")
    in_base, in_upd = F.col("_q_b").isNotNull(), F.col("_q_u").isNotNull()
    return merged.select(
        key,
        F.when(in_base, F.col("_q_bn")).otherwise(F.col("_q_un")).alias(name),
        F.when(in_upd, F.col("_q_up")).otherwise(F.col("_q_bp")).alias(price),
        F.when(in_base & in_upd, "updated").when(in_upd, "inserted").otherwise("unchanged").alias("status"))


def update_in_place(spark: SparkSession, path: str, updates: DataFrame, batch: str, key: str, name: str, price: str) -> DataFrame:
    """Merge a batch of updates into the table at ``path`` and return what it holds now.

    ``status`` tells what the last batch did to each row.  A batch that was
    merged before changes nothing.
    """
    replace_table(spark, path, batch, lambda table: apply_updates(table, updates, key, name, price))
    return read_current(spark, path)


def first_positions(values: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe row, the smallest position holding an equal value, or -1.

    ``values(pos, value)``, ``probes(probe)``; repeated probes are kept.
    """
    firsts = values.groupBy(F.col("value").alias("probe")).agg(F.min("pos").alias("first_pos"))
    return (probes.join(firsts, "probe", "left")
            .select("probe", F.coalesce("first_pos", F.lit(-1)).cast("long").alias("first_pos")))


def curve_scores(readings: DataFrame, curves: DataFrame, kind: str, x: str) -> DataFrame:
    """Add ``score``: the reading's type curve ``sum(coefficient * x^exponent)``.

    ``curves(<kind>, exponent, coefficient)``.  Terms are gathered per type and
    joined to the readings; Spark broadcasts them if their size in bytes allows.
    A type without terms scores 0 and a NULL x scores NULL.
    """
    terms = curves.groupBy(kind).agg(F.collect_list(F.struct("exponent", "coefficient")).alias("_q_terms"))
    poly = F.aggregate("_q_terms", F.lit(0.0),
                       lambda acc, t: acc + t["coefficient"] * F.pow(F.col(x), t["exponent"]))
    return (readings.join(terms, kind, "left")
            .withColumn("score", F.when(F.col("_q_terms").isNull(), F.lit(0.0)).otherwise(poly))
            .drop("_q_terms"))


def given_name(full_name: Column) -> Column:
    """Given name of a quoted ``Family, Given`` field: two characters past the first comma."""
    s = F.regexp_replace(full_name, '^[\\t\\n\\r"]+|[\\t\\n\\r"]+$', "")
    comma = F.instr(s, ",")
    return F.when(comma > 0, F.substring(s, comma + 2, F.length(s)))


def integer_lists(files: DataFrame) -> DataFrame:
    """``(file, pos, value)`` from ``files(file, text)`` holding integers separated by
    commas, spaces or line breaks; a piece that is not a 64-bit integer is NULL."""
    pieces = F.filter(F.split("text", "[,\\s]+"), lambda p: p != F.lit(""))
    return (files.select("file", F.posexplode(pieces).alias("_q_i", "_q_p"))
            .select("file", (F.col("_q_i") + 1).cast("long").alias("pos"),
                    F.col("_q_p").try_cast("long").alias("value")))


CATALOG_SEPARATOR = ", "


def parse_catalog(lines: DataFrame, sep: str = CATALOG_SEPARATOR) -> DataFrame:
    """Nested book records from ``lines(line_id, line)``; bad lines are flagged, never fatal.

    A valid line has exactly four fields - title, publication year, author name,
    author birth year - and both years are plain digit strings.
    """
    fields = F.split(F.col("line"), sep.replace("|", "\\|"))
    n = F.coalesce(F.size("_q_f"), F.lit(0))
    digits = r"^[0-9]+\z"
    f2, f4 = F.try_element_at("_q_f", F.lit(2)), F.try_element_at("_q_f", F.lit(4))
    numbers_ok = F.coalesce(f2.rlike(digits) & f4.rlike(digits), F.lit(False))
    reason = F.when(F.col("line").isNull() | (n != 4), "field_count").when(~numbers_ok, "bad_number").otherwise("ok")
    valid = F.col("reason") == "ok"
    author = F.struct(F.try_element_at("_q_f", F.lit(3)).alias("name"), f4.try_cast("int").alias("birth_year"))
    return (lines.withColumn("_q_f", fields).withColumn("reason", reason)
            .select("line_id", valid.alias("valid"), "reason",
                    F.when(valid, F.try_element_at("_q_f", F.lit(1))).alias("title"),
                    F.when(valid, f2.try_cast("int")).alias("pub_date"),
                    F.when(valid, author).alias("author")))


def write_catalog(records: DataFrame, path: str) -> None:
    """Write the valid records as JSON text, one per line."""
    fields = F.struct("line_id", "title", "pub_date", "author")
    records.where("valid").select(F.to_json(fields).alias("value")).write.text(path)


def books_by(records: DataFrame, author: str) -> DataFrame:
    """One row: the author name and how many valid records carry it exactly."""
    return (records.where(F.col("valid") & (F.col("author.name") == F.lit(author)))
            .agg(F.count(F.lit(1)).alias("books"))
            .select(F.lit(author).alias("author"), "books"))


def oldest_record(records: DataFrame) -> DataFrame:
    """The valid record with the smallest publication year, smallest id on ties."""
    return (records.where(F.col("valid")).orderBy("pub_date", "line_id").limit(1)
            .select("line_id", "title", "pub_date", F.col("author.name").alias("author_name")))


def packed_totals(df: DataFrame, id_cols: Sequence[str], cell_cols: Sequence[str], sep: str = ";") -> DataFrame:
    """Keep the id columns and add up every plain digit token packed into the other cells."""
    parts = [F.coalesce(F.split(F.col(c), sep), F.array().cast("array<string>")) for c in cell_cols]
    tokens = F.filter(F.flatten(F.array(*parts)), lambda t: t.rlike(r"^[0-9]+\z"))
    # A token too long for a 64-bit integer makes the total NULL rather than failing.
    total = F.aggregate(tokens, F.lit(0).cast("long"), lambda acc, t: F.try_add(acc, t.try_cast("long")))
    return df.select(*id_cols, total.alias("total_genomes"))


def weighted_grades(scores: DataFrame, key: str, kind: str, points: str, test_kind: str, homework_kind: str,
                    test_weight: float = 0.25, homework_weight: float = 0.125) -> DataFrame:
    """Weighted score per student; exactly one lowest homework is dropped.

    Rounded half to even to a whole number.
    """
    is_test, is_hw = F.col(kind) == test_kind, F.col(kind) == homework_kind
    agg = scores.groupBy(key).agg(
        F.count(F.when(is_test, True)).alias("n_tests"),
        F.count(F.when(is_hw, True)).alias("n_homeworks"),
        F.coalesce(F.sum(F.when(is_test, F.col(points))), F.lit(0.0)).alias("_q_t"),
        F.coalesce(F.sum(F.when(is_hw, F.col(points))), F.lit(0.0)).alias("_q_h"),
        F.coalesce(F.min(F.when(is_hw, F.col(points))), F.lit(0.0)).alias("_q_m"))
    raw = F.lit(test_weight) * F.col("_q_t") + F.lit(homework_weight) * (F.col("_q_h") - F.col("_q_m"))
    return agg.select(key, "n_tests", "n_homeworks", F.bround(raw, 0).cast("long").alias("score"))


def pair_by_position(left: DataFrame, left_order: Sequence[Column], right: DataFrame,
                     right_order: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th of ``right``; cut to the shorter.

    Both sides are numbered with the distributed rank, then joined on the
    number; ``position`` counts from 1.
    """
    a = global_rank(left, left_order, "position")
    b = global_rank(right, right_order, "position")
    return a.join(b, "position")
