"""Mix sources to target weights by iterative proportional fitting.

Tokens are summed by source, language and topic.  The sums are then raked:
scaled to the target shares of one column after the other, again and again,
until all marginals agree.  The ratio of raked to present tokens is the rate at
which a document of that cell is taken: 0.4 keeps four in ten, 2.3 repeats every
document twice and three in ten once more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quarry.stored import stored

Target = float | Mapping[str, float]


def layout_topic(text: Column) -> Column:
    """A rough topic from a text's layout, for corpora without topic labels."""
    bars, marks = F.regexp_count(text, F.lit(r"\|")), F.regexp_count(text, F.lit(r"[0-9@#$%&*{}<>=_]"))
    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty").when(bars * 40 > F.length(text), "table")
            .when(marks * 12 > F.length(text), "technical").otherwise("prose"))


def _shares(cells: DataFrame, column: str, target: Target) -> DataFrame:
    """The target share of every value of a column that occurs."""
    sums = cells.groupBy(column).agg(F.sum("tokens").alias("present"))
    if isinstance(target, Mapping):
        listed = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])[F.col(column).cast("string")]
        rest = max(0.0, 1 - sum(target.values()))
        sums = sums.withColumn("listed", listed.cast("double"))
        other = sums.where("listed IS NULL").agg(F.sum("present").alias("other"))
        sums = sums.crossJoin(F.broadcast(other))  # one row
        wanted = F.coalesce("listed", F.lit(rest) * F.col("present") / F.col("other"))
    else:
        wanted = F.pow("present", F.lit(float(target)))
    sums = sums.select(F.col(column).alias("value"), wanted.alias("wanted"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("wanted").alias("all")))).select(
        "value", F.coalesce(F.try_divide("wanted", "all"), F.lit(0.0)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, Target], tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """Add ``raked`` to cells with ``tokens``: weights whose marginals follow the targets.

    A target maps values to shares (values it leaves out divide the rest as they
    do now) or is an exponent: present shares are raised to it, so that 1 keeps
    them and smaller numbers level them.  Stops once no marginal is off by more
    than ``tolerance`` of itself, or after ``rounds`` if targets contradict.  A
    value whose cells all have a target of 0 elsewhere stays at 0.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    shares = {c: stored(_shares(cells, c, t)) for c, t in targets.items()}
    cells = cells.withColumn("raked", F.col("tokens").cast("double"))
    for _ in range(rounds):
        off = F.lit(0.0)
        for column, share in shares.items():
            sums = cells.groupBy(F.col(column).alias("value")).agg(F.sum("raked").alias("now"))
            factor = sums.join(share, sums["value"].eqNullSafe(share["value"])).select(
                sums["value"], F.coalesce(F.try_divide(F.col("share") * F.lit(float(total)), F.col("now")), F.lit(1.0)).alias("factor"))
            cells = cells.join(factor, cells[column].eqNullSafe(factor["value"])).drop("value").withColumn(
                "raked", F.col("raked") * F.col("factor"))
            off = F.greatest(off, F.abs(F.col("factor") - 1))
            cells = cells.withColumn("off", off).drop("factor")
            off = F.col("off")
        cells = stored(cells)
        worst = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if worst is None or worst <= tolerance:
            break
    return cells


def sample_to_targets(docs: DataFrame, targets: Mapping[str, Target], text: str = "text",
                      keys: Sequence[str] = ("doc_id",), epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Sample documents so that their tokens follow the target shares.

    ``targets`` names columns of ``docs``, or ``topic`` for the layout topic of the text.
    ``epochs`` sizes the result: 1 asks for as many tokens as there are now.
    Returns the rows taken, as struct ``row``, with ``n_tokens``, the ``rate`` of
    their cell and ``copies``, how often to use them.  The draw depends only on
    ``seed`` and ``keys``, so it repeats.

    Null values of a column are a value of their own.  Texts without words weigh
    as one token, so none is lost for being empty.
    """
    value = {c: F.col(c) if c in docs.columns else layout_topic(F.col(text)) for c in targets}
    words = F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), words.alias("n_tokens"),
                       *[v.alias(c) for c, v in value.items()])
    cells = stored(rows.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens")))
    rates = rake(cells, targets).select(
        *[F.col(c).alias(f"cell_{c}") for c in targets], (F.col("raked") / F.col("tokens") * epochs).alias("rate"))
    match = [rows[c].eqNullSafe(rates[f"cell_{c}"]) for c in targets]
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"row.{k}") for k in keys]), F.lit(2**53)) / F.lit(float(2**53))
    whole = F.floor("rate")
    return rows.join(rates, match).withColumn(
        "copies", (whole + (draw < F.col("rate") - whole).cast("int")).cast("int")).where("copies > 0").select(
        "row", *[F.col(c) for c in targets], "n_tokens", "rate", "copies")


# Level large sources most, languages less, and layouts a little.
LEVELLED = {"source": 0.7, "lang": 0.8, "topic": 0.9}


def mixed_documents(spark, folder: str) -> DataFrame:
    """Sample the stored documents towards levelled sources, languages and topics."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "text")
    return sample_to_targets(docs, LEVELLED).select(
        "row.doc_id", "source", "lang", "topic", "n_tokens", "rate", "copies")
