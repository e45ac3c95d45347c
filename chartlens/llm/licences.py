"""Find licence notices in texts with a trained paragraph classifier.

A sparse logistic regression over words and word pairs gives each passage of a
paragraph a licence family or ``unknown``.  A family counts only above a
probability that is calibrated on passages kept out of the training, and if the
passage also resembles a known notice of that family.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.licence_notices import DECLARATIONS, MENTIONS, NOTICES, OTHER_SENTENCES

UNKNOWN = "unknown"
#: Words in a passage, and from the start of one to the next: whatever has up to 25
#: words lies in one of them whole.
PASSAGE = 32
STEP = 8
FEATURES = 1 << 14
#: Notices that are set in each training paragraph, one at a time.
USES = 2
#: Share of a known notice's words that confirms a prediction.
LEAST_LIKENESS = 0.7
WORD = r"[\p{L}\p{N}]+(?:[.]\p{N}[\p{L}\p{N}]*)*"
#: A line break inside a sentence: after a long line, before a small letter or a
#: digit, or between two capitalised words, as in the name of a licence.
WRAP = (
    r"(?<=[^\n]{40})(?:(?<![.!?:])\r?\n(?=[ \t#*/]*[\p{Ll}\p{N}(])"
    r"|(?<=\b\p{Lu}\p{L}{1,30})\r?\n(?=[ \t#*/]*\p{Lu}))"
)


@dataclass
class LicenceModel:
    pipeline: PipelineModel
    families: list[str]
    least_probability: float


def _known_notices() -> list[dict]:
    """``family, parts, least`` of what can confirm a prediction: the different words
    of a notice, and how many of them a passage needs.  Few words say little without
    their order, so a declaration also has its word pairs, and needs all parts."""
    known = []
    for table in (NOTICES, DECLARATIONS):
        for family, text in ((family, text) for family, texts in table.items() for text in texts):
            words = re.findall(r"[^\W_]+(?:\.[0-9][^\W_]*)*", text.lower())
            pairs = [f"{a} {b}" for a, b in zip(words, words[1:])] if table is DECLARATIONS else []
            parts = list(dict.fromkeys(words + pairs))
            known.append({"family": family, "parts": parts, "least": len(parts) if pairs else math.ceil(LEAST_LIKENESS * len(parts))})
    return known


def confirmable(text: Column) -> Column:
    """Whether a known notice could confirm a passage of ``text``; false only if none can.

    A passage that has ``least`` of a notice's parts has at least one of any
    ``len(parts) - least + 1`` of them.  The longest are taken, as they are rare.
    """
    needed = {part for n in _known_notices() for part in sorted(n["parts"], key=lambda p: (-len(p), p))[: len(n["parts"]) - n["least"] + 1]}
    # Whoever has a pair of words has either of them.
    needed = {part for part in needed if not (" " in part and needed & set(part.split()))}
    # By first letters, so that most words of a text fail after a letter or two.
    starts: dict[str, dict[str, list[str]]] = {}
    for part in sorted(needed):
        starts.setdefault(part[0], {}).setdefault(part[1], []).append(re.escape(part[2:]).replace("\\ ", r"[^\p{L}\p{N}]+"))
    either = "|".join(a + "(?:" + "|".join(f"{b}(?:{'|'.join(ends)})" for b, ends in seconds.items()) + ")" for a, seconds in starts.items())
    return F.lower(text).rlike(rf"(?=[{''.join(starts)}])(?<![\p{{L}}\p{{N}}])(?:{either})(?![\p{{L}}\p{{N}}])")


def _examples(spark: SparkSession, paragraphs: DataFrame, most: int) -> DataFrame:
    """Labelled ``text, family, held_out``: notices alone and inside other text, and
    other text with and without words that notices use."""
    known = [(text, family) for table in (NOTICES, DECLARATIONS) for family, texts in table.items() for text in texts]
    known += [(t, UNKNOWN) for t in (*OTHER_SENTENCES, *MENTIONS)]
    seeds = spark.createDataFrame([(i, *row) for i, row in enumerate(known)], "place int, text string, family string")
    others = paragraphs.select(F.col("text").alias("around"), F.xxhash64("text").alias("hash"))
    # The smallest hash of each of ``most`` classes: no sort, and bounded for the broadcast.
    least = others.groupBy(F.pmod("hash", F.lit(most)).alias("class")).agg(F.min("hash").alias("hash")).select("hash")
    picked = others.join(F.broadcast(least), "hash").dropDuplicates(["hash"]).where(~confirmable(F.col("around")))
    cut = F.split("around", r"\s+")
    # As many words on either side as a notice can have in its passage.
    size = lambda seed: (F.pmod(F.xxhash64("around", "turn", F.lit(seed)), F.lit(4)) * STEP).cast("int")
    some = picked.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(USES)))).withColumn("draw", F.abs(F.xxhash64("around", "turn"))).select(
        (F.col("draw") % len(known)).cast("int").alias("place"), "draw",
        F.array_join(F.slice(cut, 1, size(2)), " ").alias("before"), F.array_join(F.slice(cut, PASSAGE, size(3)), " ").alias("after"),
    )
    cue = F.element_at(F.array(*map(F.lit, ("license", "copyright", "licensed", "redistribute", "version", "public"))), (F.col("draw") % 6 + 1).cast("int"))
    inside = some.join(seeds, "place")
    return (
        seeds.select("text", "family", F.lit(0).alias("draw"))
        .union(inside.select(F.concat_ws(" ", "before", "text", "after"), "family", "draw"))
        .union(some.select(F.concat_ws(" ", "before", cue, "after"), F.lit(UNKNOWN), "draw"))
        .select("text", "family", (F.xxhash64("draw") % 5 == 1).alias("held_out"))
    )


def train_licence_model(paragraphs: DataFrame, most: int = 2000) -> LicenceModel:
    """Fit the classifier on the built-in notices, set among at most ``most`` of the
    given ``paragraphs`` (column ``text``), chosen by a hash."""
    examples = _examples(paragraphs.sparkSession, paragraphs, most).coalesce(2).cache()
    words = SQLTransformer(statement=f"SELECT *, regexp_extract_all(lower(text), r'{WORD}', 0) AS words FROM __THIS__")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__")
    stages = [
        words, NGram(n=2, inputCol="words", outputCol="pairs"), both,
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
    ]
    labels = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
    fit = LogisticRegression(maxIter=40, regParam=0.0003, elasticNetParam=0.0, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[*stages, fit]).fit(labels.transform(examples.where("not held_out")))
    families = list(labels.labels)
    # No more than one in a hundred unseen other paragraphs may pass.
    passed = _scored(model, families, examples.where(f"held_out and family = '{UNKNOWN}'")).agg(F.percentile("probability", 0.99)).first()[0]
    examples.unpersist()
    return LicenceModel(model, families, min(0.9, max(0.5, passed or 0.5)))


def _scored(model: PipelineModel, families: list[str], paragraphs: DataFrame) -> DataFrame:
    """With the likeliest family other than ``unknown`` and its probability."""
    chances = vector_to_array(F.col("probability"))
    named = F.arrays_zip(chances.alias("p"), F.array(*map(F.lit, families)).alias("family"))
    best = F.array_max(F.filter(named, lambda x: x["family"] != UNKNOWN))
    return model.transform(paragraphs).withColumn("best", best).select(
        *paragraphs.columns, "words", "grams", F.col("best.family").alias("predicted"), F.col("best.p").alias("probability")
    )


def _passages(docs: DataFrame) -> DataFrame:
    """``row, doc_id, paragraph, passage, text`` of the overlapping passages that can be confirmed."""
    rows = docs.where(confirmable(F.col("text"))).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    joined = F.regexp_replace("text", WRAP, " ")
    paragraphs = rows.select("row", "doc_id", F.posexplode(F.split(joined, "\n")).alias("paragraph", "text")).where(confirmable(F.col("text")))
    cut = paragraphs.select("row", "doc_id", "paragraph", F.regexp_extract_all("text", F.lit(r"\s*\S+\s*"), F.lit(0)).alias("cut"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("cut") - PASSAGE + STEP - 1), F.lit(STEP))
    passages = F.transform(starts, lambda at: F.array_join(F.slice("cut", at + 1, PASSAGE), ""))
    return cut.select("row", "doc_id", "paragraph", F.posexplode(passages).alias("passage", "text")).where(confirmable(F.col("text")))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices in ``text``: ``doc_id, paragraph, family, probability, likeness, notice``.

    Paragraphs are lines, numbered from 0; lines wrapped within a sentence are one.
    Texts are read whole.  Of a paragraph the likeliest passage counts, which is all
    of it up to ``PASSAGE`` words.  Only passages that no known notice can confirm
    are left unscored.  Documents without a notice, and null texts, have no row;
    repeated rows repeat theirs.
    """
    scored = _scored(model.pipeline, model.families, _passages(docs))
    notices = F.from_json(F.lit(json.dumps(_known_notices())), "array<struct<family string, parts array<string>, least int>>")
    shared = lambda n: F.size(F.array_intersect(n["parts"], F.col("grams")))
    alike = F.transform(
        F.filter(notices, lambda n: (n["family"] == F.col("predicted")) & (shared(n) >= n["least"])), lambda n: shared(n) / F.size(n["parts"])
    )
    passed = scored.where(F.col("probability") >= model.least_probability).withColumn("likeness", F.array_max(alike)).where("likeness is not null")
    found = F.struct("doc_id", F.col("predicted").alias("family"), "probability", "likeness", F.col("text").alias("notice"))
    best = passed.groupBy("row", "paragraph").agg(F.max_by(found, F.struct("probability", -F.col("passage"))).alias("best"))
    return best.select("best.doc_id", "paragraph", "best.family", "best.probability", "best.likeness", "best.notice")
