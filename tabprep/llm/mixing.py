"""Mixing documents to target weights by iterative proportional fitting.

The tokens of all documents are counted per source, language and topic. Raking scales these cells
until the shares of every source, of every language and of every topic meet their targets at once.
Documents are then sampled so that each cell keeps its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.sources.tables import cut_lineage, load_table, work_dir

#: Targets are the natural shares to this power, which lifts small groups over large ones.
TEMPER = 0.85
#: The scarcest cells, with up to this share of the wanted tokens together, keep all their documents even
#: if they fall short of their weight; otherwise one rare cell would thin out everything else.
SCARCE = 0.05
#: Rounds of raking, and the largest deviation from a target share at which it stops early.
ROUNDS, CLOSE = 12, 1e-4
#: What a text is about, by the first of these patterns that it holds; all other texts are prose.
#: Redacted addresses and numbers still count as contacts.
TOPICS = {"licensed work": "icensed under|eleased under", "contact": "@|\\+[0-9]|<(?:EMAIL|PHONE)>", "listing": " \\| "}
SIDES = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """The topic of a text, one of ``TOPICS`` or ``prose``."""
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = TEMPER) -> DataFrame:
    """Add ``share``, the wanted share of each cell (source, lang, topic, tokens), summing to 1.

    ``targets`` gives shares by side and value, such as ``{"lang": {"en": 0.6, "de": 0.4}}``; a side
    without targets gets its natural shares to the power ``temper``. A value that its side's targets
    leave out gets nothing. NULL is a value like any other.
    """
    every = Window.partitionBy(F.lit(1))
    for side in SIDES:
        own = Window.partitionBy(side)
        if targets and side in targets:
            wanted = F.lit(0.0)
            for value, share in targets[side].items():
                wanted = F.when(F.col(side).eqNullSafe(F.lit(value)), share).otherwise(wanted)
        else:
            wanted = F.pow(F.sum("tokens").over(own), F.lit(temper))
        cells = cells.withColumn(f"want_{side}", wanted.cast("double"))
        part = F.col(f"want_{side}") / F.count("*").over(own)
        cells = cells.withColumn(f"want_{side}", F.try_divide(f"want_{side}", F.sum(part).over(every)))
    cells = cut_lineage(cells.withColumn("share", F.try_divide(F.col("tokens").cast("double"), F.sum("tokens").over(every))))
    for _ in range(ROUNDS):
        gaps = []
        for side in SIDES:
            now = F.sum("share").over(Window.partitionBy(side))
            cells = cells.withColumn(f"gap_{side}", F.abs(now - F.col(f"want_{side}")))
            cells = cells.withColumn("share", F.coalesce(F.col("share") * F.try_divide(f"want_{side}", now), F.lit(0.0)))
            gaps.append(F.max(f"gap_{side}"))
        cells = cut_lineage(cells)
        if (cells.agg(F.greatest(*gaps)).first()[0] or 0.0) <= CLOSE:
            break
    return cells.select(*SIDES, "tokens", "share")


def mix_documents(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    language_column: str = "lang",
    seed: int = 0,
) -> DataFrame:
    """A sample of the documents whose tokens are spread over sources, languages and topics as wanted.

    Adds ``mix_tokens`` (words of the text), ``mix_topic`` and ``mix_probability``. The cells that are
    wanted most, compared with what there is, keep all their documents. A NULL source or language is a
    group of its own. NULL and blank texts have no tokens and are always kept. The same id and seed
    always give the same decision, so repeated rows stay or go together.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.when(F.trim(text) == "", 0).otherwise(F.regexp_count(text, F.lit("\\S+"))).cast("long")
    marked = docs.drop("mix_tokens", "mix_topic", "mix_probability").withColumn("mix_topic", topic_of(text))
    side = [F.col(source_column).alias("source"), F.col(language_column).alias("lang"), F.col("mix_topic").alias("topic")]
    cells = marked.select(*side, words.alias("tokens")).groupBy(*SIDES).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    path = f"{work_dir(spark, 'mixing')}/cells"
    cells.write.parquet(path)

    raked = rake(spark.read.parquet(path), targets)
    scarcest = Window.partitionBy(F.lit(1)).orderBy(F.desc("ratio"), *SIDES)
    raked = raked.withColumn("ratio", F.col("share") / F.col("tokens")).withColumn("above", F.sum("share").over(scarcest))
    full = F.max(F.when(F.col("above") >= SCARCE, F.col("ratio"))).over(Window.partitionBy(F.lit(1)))
    keep = F.least(F.try_divide("ratio", full), F.lit(1.0))
    raked.select(
        F.col("source").alias("_source"), F.col("lang").alias("_lang"), F.col("topic").alias("_topic"), keep.alias("_keep")
    ).write.parquet(f"{path}-kept")
    chances = spark.read.parquet(f"{path}-kept")

    same = F.col(source_column).eqNullSafe(F.col("_source")) & F.col(language_column).eqNullSafe(F.col("_lang")) & (F.col("mix_topic") == F.col("_topic"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) / F.lit(float(1 << 53))
    joined = marked.withColumn("mix_tokens", words).join(chances, same, "left")
    chance = F.when(F.col("mix_tokens") == 0, 1.0).otherwise(F.coalesce("_keep", F.lit(1.0)))
    joined = joined.withColumn("mix_probability", chance).where(draw < F.col("mix_probability"))
    return joined.select(*marked.columns, "mix_tokens", "mix_probability")


def mixed_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Documents sampled to tempered shares of sources, languages and topics."""
    mixed = mix_documents(load_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix_topic", "mix_tokens", "mix_probability")
