"""Secrets in texts: candidates, of which a random forest removes the false positives.

Any run of 20 or more characters that keys are made of is a candidate, and so is whatever is assigned
to a name such as password or token, however short. Most are ordinary words, addresses or identifiers. A forest trained on labelled findings tells them apart by the
candidate's length, its changes between letters, digits and cases, how much of it common words of
the corpus cover, whether it is part of a path, and the words around it. All of it runs on
built-in functions and Spark's own forest.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.session import reliable_checkpoint

#: A name that secrets have, up to where its value begins, and a value or a long run of key characters.
ASSIGNMENT = r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|credentials?)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
CANDIDATE = rf"{ASSIGNMENT}[^\s\"',;]++|[A-Za-z0-9_+/=\-]{{20,}}+"
#: Characters before and after a candidate that count as its surroundings.
AROUND = 40
#: The candidate with the text on either side of it, all looked for at a place where one begins.
SURROUNDED = rf"(?s)(?={CANDIDATE})(?<=(^.{{0,{AROUND - 1}}}|.{{{AROUND}}}))({CANDIDATE})(?=(.{{0,{AROUND}}}))"
KEY_WORDS = r"(?i)(token|secret|passw|api.?key|access.?key|auth|credential|private)"
SAMPLE_WORDS = r"(?i)(example|sample|dummy|placeholder|changeme|your|xxxx)"
DICTIONARY_WORDS = 500
MAX_TRAINING_FINDINGS = 20_000
FEATURES = ["length", "changes", "digits", "capitals", "variety", "familiar_pairs", "dictionary", "slashes", "in_path", "assigned", "quoted", "key_word", "sample_word"]


def candidates(docs: DataFrame) -> DataFrame:
    """One row per occurrence of a candidate: doc_id, secret, start (from 0), and the text before and
    after it. Null and empty texts have none."""
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.monotonically_increasing_id().alias("row_no")).where(F.col("text").rlike(CANDIDATE))
    before, found, after = (F.regexp_extract_all("text", F.lit(SURROUNDED), F.lit(k)) for k in (1, 2, 3))
    # The lengths of the texts between candidates tell where each one starts.
    gaps = F.transform(F.split("text", CANDIDATE, -1), F.length)
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"), before.alias("before"), after.alias("after"))
    each = rows.select("doc_id", "row_no", F.posexplode(parts).alias("place", "c")).select("doc_id", "row_no", "place", "c.*")
    # A text can hold any number of candidates, so their places are summed up as rows, once.
    each = reliable_checkpoint(each.where("found IS NOT NULL"))
    so_far = Window.partitionBy("row_no").orderBy("place")
    start = F.sum(F.col("gap") + F.length("found")).over(so_far) - F.length("found")
    secret = F.regexp_replace("found", f"^{ASSIGNMENT}", "")
    name = F.left("found", F.length("found") - F.length("secret"))
    each = each.withColumn("start", start).withColumn("secret", secret)
    return each.select("doc_id", "secret", (F.col("start") + F.length(name)).cast("int").alias("start"), F.right(F.concat("before", name), F.lit(AROUND)).alias("before"), "after")


def common_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The commonest words of three to twelve letters in the whole corpus."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,12}+\b"), F.lit(0))).alias("word"))
    top = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r["word"] for r in top.collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's inputs; ``dictionary`` holds lower-case words."""
    secret, before, after = F.col("secret"), F.col("before"), F.col("after")
    length = F.length(secret)

    def share(pattern: str, of: Column = secret) -> Column:
        return (length - F.length(F.regexp_replace(of, pattern, ""))) / length

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(secret, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    # Longest first, as the first alternative that fits is taken.
    words = "|".join(map(re.escape, sorted(dictionary, key=lambda w: (-len(w), w)))) or "(?!)"
    pairs = "|".join(sorted({w[k : k + 2] for w in dictionary for k in range(len(w) - 1)})) or "(?!)"
    columns = {
        "length": length, "changes": F.length(kinds) / length, "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(F.lower(secret), ""))) / length,
        "familiar_pairs": F.regexp_count(F.lower(secret), F.lit(f"(?={pairs})")) / length,
        "dictionary": share(words, F.lower(secret)), "slashes": share("/"),
        "in_path": before.rlike(r"(://|/|\.|@)\S*$") | after.rlike(r"^[.@]\w"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"), "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
        "key_word": before.rlike(KEY_WORDS), "sample_word": before.rlike(SAMPLE_WORDS) | secret.rlike(SAMPLE_WORDS),
    }
    return found.withColumns({k: v.cast("double") for k, v in columns.items()})


def train_forest(labelled: DataFrame, most: int = MAX_TRAINING_FINDINGS) -> PipelineModel | float | None:
    """Fit the forest on findings with features and ``is_secret`` (1 or 0), at most ``most`` of
    them, chosen by a hash; null labels are left out. Findings that all have the same label give
    that label instead, and none give None."""
    rows = labelled.where(F.col("is_secret").isNotNull()).select(*FEATURES, F.col("is_secret").cast("double").alias("is_secret"), F.xxhash64("doc_id", "secret", "start").alias("_order"))
    rows = reliable_checkpoint(rows.orderBy("_order").limit(most).drop("_order"))
    least, largest = rows.agg(F.min("is_secret"), F.max("is_secret")).first()
    if least == largest:
        return least
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=20, maxDepth=6, seed=7)
    # A fitted forest holds a training summary that tasks can't receive; its copy doesn't.
    return PipelineModel([vector, forest.fit(vector.transform(rows)).copy()])


def scan_secrets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per occurrence of a candidate: doc_id, secret, start, probability, and is_secret (0.5 or more).

    ``labels`` holds findings that people or other tools have judged: doc_id, secret, is_secret,
    and start if each occurrence was judged by itself; otherwise a label holds for all of them.
    Where no candidate has a label, nothing can be learned: probability and is_secret are null. Where
    all labels are the same, every candidate gets that label.
    """
    found = reliable_checkpoint(with_features(candidates(docs), common_words(docs)))
    keys = ["doc_id", "secret", *(["start"] if "start" in labels.columns else [])]
    judged = found.join(labels.select(*keys, "is_secret").dropDuplicates(keys), keys)
    model = train_forest(judged)
    if isinstance(model, PipelineModel):
        out = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    else:
        out = found.withColumn("probability", F.lit(model).cast("double"))
    return out.select("doc_id", "secret", "start", "probability", (F.col("probability") >= 0.5).alias("is_secret"))
