"""Credentials left in texts, with a random forest against false alarms.

Every long run of letters and digits is a candidate, and so is a short value that
is assigned to a telling name.  The forest tells secrets
from part numbers, card numbers and shouted words by the length of the run, how
often its kind of character changes, how much of it is made of common words,
the path of the text, and the words before it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwatch.operators.sizing import cut_lineage, small_side

TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 400
MASK = "[SECRET]"
FEATURES = ["length", "changes", "common", "sample_path", "named", "assigned"]

_RUN = "[A-Za-z0-9+/_-]"
# A whole run of sixteen characters or more, with a digit or two capitals among them.
_CANDIDATE = f"(?<!{_RUN})(?=[A-Za-z+/_-]*(?:[0-9]|[A-Z]{_RUN}*[A-Z])){_RUN}{{16,}}"
# A shorter value with letters and digits, right after a telling name and a sign.
_SHORT = ("(?<=(?i:passw|passwd|password|passphrase|pwd|secret|token|key|auth|credential|credentials)[\"']{0,1}[=:][\"' ]{0,2})"
          "(?=[^\\s\"'&,;]*[0-9])(?=[^\\s\"'&,;]*[A-Za-z])[^\\s\"'&,;]{6,}")
_CANDIDATE = f"(?:{_CANDIDATE}|{_SHORT})"
# The end of the word before, where it assigns something to a name.
_ASSIGNED_NAME = "[A-Za-z_-]{1,15}[\"']?[=:][\"']?$"
# What lies between a candidate and the one before it, and the candidate.
_LEAD_AND_CANDIDATE = f"(?s)\\G(.*?)({_CANDIDATE})"
_NAMES = "(?i)(passw|pwd|secret|token|api|key|auth|credential)"
# Key formats with a fixed prefix: AWS, GitHub, Slack, Google.
_KEY_FORMATS = "^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})$"


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of three letters or more in all documents."""
    word = F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")
    rows = (docs.select(word).where(F.length("word") >= 3)
            .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect())
    return [r.word for r in rows]


def secret_candidates(docs: DataFrame, dictionary: list[str], path: str = "source") -> DataFrame:
    """Candidates of every whole text with their features: `doc_id`, `value`
    and the columns of `FEATURES`."""
    place = F.coalesce(F.col(path), F.lit("")) if path in docs.columns else F.lit("")
    words = docs.select("doc_id", place.alias("path"), F.split("text", r"\s+").alias("words"))
    zipped = F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"),
                          F.concat(F.array(F.lit(""), F.lit("")), "words").alias("earlier"))
    named = F.transform(zipped, lambda w: w.withField("word", F.when(
        w["before"].rlike(_ASSIGNED_NAME), F.concat(F.regexp_extract(w["before"], _ASSIGNED_NAME, 0), F.lit(" "), w["word"]))
        .otherwise(w["word"])))
    found = words.select("doc_id", "path", F.explode(F.filter(named, lambda w: w["word"].rlike(_CANDIDATE))).alias("w"))
    part = lambda group: F.regexp_extract_all("w.word", F.lit(_LEAD_AND_CANDIDATE), F.lit(group))
    pairs = F.arrays_zip(part(1).alias("lead"), part(2).alias("value"))
    found = found.select("doc_id", "path", "w", F.posexplode(pairs).alias("place", "pair"))
    # The words before belong to the first candidate of a word only.
    lead = F.when(F.col("place") == 0, F.concat_ws(" ", "w.earlier", "w.before", "pair.lead")).otherwise(F.col("pair.lead"))
    found = found.select("doc_id", "path", F.col("pair.value").alias("value"), lead.alias("lead"))
    changes = F.regexp_count("value", F.lit("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"))
    rest = F.regexp_replace(F.lower("value"), "|".join(sorted(dictionary, key=len, reverse=True)) or "(?!)", "")
    number = lambda c: c.cast("double")
    return found.select(
        "doc_id", "value", number(F.length("value")).alias("length"), (changes / F.length("value")).alias("changes"),
        (1 - F.length(rest) / F.length("value")).alias("common"),
        number(F.col("path").rlike("(?i)(test|example|sample|mock|fixture)")).alias("sample_path"),
        number(F.col("lead").rlike(_NAMES)).alias("named"),
        number(F.col("lead").rlike("[=:]\\s*[\"']?$")).alias("assigned"))


def label_by_format() -> Column:
    """First labels where nobody has reviewed findings: 1 for key formats with a
    fixed prefix and for mixed values assigned to a telling name, 0 for plain
    numbers and for runs without digits, null for the rest."""
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return (F.when(F.col("value").rlike(_KEY_FORMATS) | (mixed & (F.col("named") + F.col("assigned") == 2)), 1.0)
            .when(F.col("value").rlike("^[0-9+/_-]+$") | ~F.col("value").rlike("[0-9]"), 0.0))


def scan_secrets(docs: DataFrame, reviewed: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Secrets in `docs` (`doc_id`, `text`, optionally a path column): `doc_id`,
    `value` and `probability`, one row per occurrence that the forest accepts.

    `reviewed` has labelled findings (`value` and `is_secret`, 0 or 1); without
    it `label_by_format` gives the labels.  Training reads at most
    `TRAINING_FINDINGS` of them.  Where only one label occurs there is nothing
    to learn, and the labels themselves decide.  Null and empty texts have no
    secrets; null ids are kept and repeated rows give repeated findings."""
    found = secret_candidates(docs, common_words(docs), path)
    if reviewed is None:
        found = found.withColumn("label", label_by_format())
    else:
        known = reviewed.groupBy("value").agg(F.max("is_secret").cast("double").alias("label"))
        found = found.join(known, "value", "left")
    found = cut_lineage(found)
    sample = cut_lineage(found.where("label is not null").orderBy(F.xxhash64("doc_id", "value")).limit(TRAINING_FINDINGS))
    if sample.select("label").distinct().count() < 2:
        return found.where("label = 1").select("doc_id", "value", F.lit(1.0).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=5).fit(vectors.transform(sample))
    scored = forest.transform(vectors.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.where("probability >= 0.5").select("doc_id", "value", "probability")


def mask_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """`docs` with every secret of a document replaced in its text by `MASK`,
    longer ones first.  Rows and columns stay as they are.  Documents without an id
    lose the secrets of all of them."""
    sized = F.struct(F.length("value").alias("length"), "value")
    values = small_side(secrets.groupBy("doc_id").agg(F.sort_array(F.collect_set(sized), False).alias("secrets")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    masked = F.aggregate("secrets", F.col("row.text"), lambda text, s: F.replace(text, s["value"], F.lit(MASK)))
    return (rows.join(values, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
            .withColumn("row", F.col("row").withField("text", F.coalesce(masked, "row.text"))).select("row.*"))
