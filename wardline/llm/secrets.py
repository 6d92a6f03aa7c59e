"""Secret scans: find credentials in texts, with a random forest that removes false positives.

Candidates are long unbroken runs of letters, digits and +/_- with a digit among them, and any value
of six or more characters without spaces that is assigned to a word for a credential. The forest
judges each by its length, the kinds of characters and the changes between them, the share that common
words cover, whether it stands in a path or names a variable, and the words beside it. Its trees become one SQL expression, so
scanning needs nothing but built-in functions and moves no rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, written

# Words that name a credential, and words that name harmless numbers and hashes.
CREDENTIAL = r"(?:secret|token|passw(?:or)?d|passphrase|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|auth(?!ors?\b)[a-z_]{0,16}|bearer)"
SECRET_WORDS = rf"(?i){CREDENTIAL}[\"']?[^A-Za-z0-9]{{0,6}}$"
# A value after = or : and a credential's name; the short look back comes first because it is cheap.
ASSIGNED = (
    r"(?<=[=:]\s{0,3}[\"'`]?)" + rf"(?<=(?i:{CREDENTIAL})[\"']?\s{{0,3}}[=:]{{1,2}}\s{{0,3}}[\"'`]?)"
    r"(?:(?<=\")[^\s\"]{6,}+|(?<=')[^\s']{6,}+|(?<=`)[^\s`]{6,}+|(?<![\"'`])[^\s\"'`=:][^\s\"'`]{4,}[^\s\"'`,;.)\]}])"
)
VALUE = ASSIGNED + r"|(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]{0,200}[0-9])[A-Za-z0-9+/_\-]{16,}+"
PLAIN_WORDS = r"(?i)(?:sha-?\d*|md5|checksum|digest|commit|revision|uuid|guid|isbn|card|account|order|invoice|phone|version|build|session|page|ref|id)[\"']?[^A-Za-z0-9]{0,6}$"
# Variables, calls, templates and addresses, which stand where a credential is filled in later.
REFERENCE = r"^(?:[$%<{\[(]|\w+://|\w+(?:\.\w+)*[(\[]|(?:self|this|os|process|env|config|settings|request|args)\.)"
# Common words and placeholders that real credentials don't contain.
DICTIONARY = (
    "the", "and", "ing", "tion", "for", "test", "example", "sample", "your", "user", "admin", "name", "file", "data", "page", "image", "http",
    "www", "html", "index", "version", "release", "report", "default", "change", "placeholder", "dummy", "xxxx", "0000", "1234", "abcd",
)
MASK = "[secret removed]"
FEATURES = ("length", "digits", "capitals", "kind_changes", "case_changes", "covered", "in_path", "secret_word", "plain_word", "assigned", "quoted", "symbols", "one_word", "reference")


def _count(value: Column, pattern: str) -> Column:
    return (F.size(F.split(value, pattern, -1)) - 1).cast("double")


def features(value: Column, before: Column, after: Column) -> list[Column]:
    """The numbers that the forest judges, in the order of FEATURES."""
    length = F.length(value)
    share = lambda chars: (length - F.length(F.translate(value, chars, ""))) / length
    flag = lambda test: F.coalesce(test.cast("double"), F.lit(0.0))
    return [
        length.cast("double"),
        share("0123456789"),
        share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _count(value, r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])") / length,
        _count(value, r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])") / length,
        (length - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))) / length,
        flag(before.rlike(r"(?:://\S*|[\w.]/|[?&]\w+=)$") | value.rlike("/.*/") | after.rlike(r"^\.\w{2,4}\b")),
        flag(before.rlike(SECRET_WORDS)),
        flag(before.rlike(PLAIN_WORDS)),
        flag(before.rlike("[=:]\\s*[\"'`]?$")),
        flag(before.rlike("[\"'`]$") & after.rlike("^[\"'`]")),
        F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")) / length,
        flag(value.rlike("^[A-Za-z]?[a-z]+$")),
        flag(value.rlike(REFERENCE)),
    ]


def candidates(text: Column) -> Column:
    """Every candidate of a text in order: value, the 48 characters before and the 24 after it; null text: none."""
    values, between = F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)), F.split(text, VALUE, -1)
    around = F.zip_with(between, F.slice(between, 2, F.greatest(F.size(between), F.lit(1))), lambda a, b: F.struct(F.right(a, F.lit(48)).alias("before"), F.left(b, F.lit(24)).alias("after")))
    found = F.zip_with(values, around, lambda v, a: F.struct(v.alias("value"), a["before"].alias("before"), a["after"].alias("after")))
    return F.coalesce(F.filter(found, lambda c: c["value"].isNotNull()), F.array().cast("array<struct<value:string,before:string,after:string>>"))


def self_labelled(documents: DataFrame) -> DataFrame:
    """Findings of the corpus with labels that hold almost surely: value, before, after, is_secret.

    A value assigned to a word for a credential is one, unless it is a plain word without quotes or stands
    for a variable; a number, or a value named or placed as something else, is none. Other findings stay unlabelled. Use it where no reviewed list exists.
    """
    found = documents.where(F.col("text").rlike(VALUE)).select(F.explode(candidates(F.col("text"))).alias("c")).select("c.*")
    named, plain = F.col("before").rlike(SECRET_WORDS), F.col("before").rlike(PLAIN_WORDS)
    assigned = F.col("before").rlike("[=:]\\s*[\"'`]?$")
    harmless = F.col("value").rlike("^[0-9_/+-]+$") | plain | F.col("before").rlike("://\\S*$")
    filled_in = F.col("value").rlike(REFERENCE) | (F.col("value").rlike("^[A-Za-z]?[a-z]+$") & ~F.col("before").rlike("[\"'`]$"))
    return found.withColumn("is_secret", F.when(named & filled_in, 0.0).when(named & assigned & ~F.col("value").rlike("^[0-9_/+-]+$"), 1.0).when(harmless & ~named, 0.0)).where("is_secret is not null")


Tree = float | tuple  # a vote, or (feature, limit, tree up to the limit, tree above it)


def _tree(lines: list[str]) -> Tree:
    """One tree from its printed rules; consumes its lines."""
    line = lines.pop(0).strip()
    if leaf := re.match(r"Predict: (\S+)", line):
        return float(leaf[1])
    rule = re.match(r"If \(feature (\d+) <= (\S+)\)", line)
    low = _tree(lines)
    lines.pop(0)  # the matching Else
    return int(rule[1]), float(rule[2]), low, _tree(lines)


def train_forest(labelled: DataFrame, trees: int = 15, depth: int = 4, sample: int = 20_000) -> list[Tree]:
    """Trees that vote 1 for a secret and 0 for anything else.

    Learns from at most `sample` labelled findings of each kind, drawn by hash. Each is shown twice,
    once without what surrounds it, so that the value alone can decide when nothing names it. If one
    kind is missing, the answer is always the other; without findings it is 0.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    labelled = written(labelled, "secret-findings")
    kinds = [labelled.where(F.col("is_secret") == k).select("value", "before", "after", "is_secret").orderBy(F.xxhash64("value", "before"), "value", "before", "after").limit(sample) for k in (0.0, 1.0)]
    both = kinds[0].union(kinds[1])
    shown = both.union(both.select("value", F.lit("").alias("before"), F.lit("").alias("after"), "is_secret"))
    rows = shown.select("is_secret", F.array(*features(F.col("value"), F.col("before"), F.col("after"))).alias("x")).cache()
    try:
        seen = {r[0] for r in rows.select("is_secret").distinct().collect()}
        if len(seen) < 2:
            return [1.0 if 1.0 in seen else 0.0]
        learner = RandomForestClassifier(labelCol="is_secret", featuresCol="v", numTrees=trees, maxDepth=depth, seed=11)
        printed = learner.fit(rows.select("is_secret", array_to_vector("x").alias("v"))).toDebugString
    finally:
        rows.unpersist()
    parts = re.split(r"\n\s*Tree \d+ \(weight [^)]*\):\n", printed)[1:]
    return [_tree([x for x in part.split("\n") if x.strip()]) for part in parts]


def votes(forest: list[Tree], x: Column) -> Column:
    """The share of trees that vote for a secret, as one expression over the array of features."""

    def vote(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, limit, low, high = tree
        return F.when(x[feature] <= limit, vote(low)).otherwise(vote(high))

    return sum((vote(tree) for tree in forest[1:]), vote(forest[0])) / len(forest)


def judged(text: Column, forest: list[Tree]) -> Column:
    """The text's candidates in order: value, score, and the text before (up to 48 characters)."""
    measured = F.transform(candidates(text), lambda c: F.struct(c["value"].alias("value"), c["before"].alias("before"), F.array(*features(c["value"], c["before"], c["after"])).alias("x")))
    return F.transform(measured, lambda c: F.struct(c["value"].alias("value"), votes(forest, c["x"]).alias("score"), c["before"].alias("before")))


def scan(documents: DataFrame, forest: list[Tree], least: float = 0.5) -> DataFrame:
    """One row for each secret found: doc_id, finding (its number among the text's candidates), length, score, sha256, context.

    The secret itself isn't returned; its SHA-256 tells equal ones. A null text has none, and a text
    with the same secret twice gives two rows. Other columns are ignored.
    """
    found = documents.where(F.col("text").rlike(VALUE)).select("doc_id", F.posexplode(judged(F.col("text"), forest)).alias("finding", "c"))
    return found.where(F.col("c.score") >= least).select(
        "doc_id", "finding", F.length("c.value").alias("length"), F.col("c.score").alias("score"), F.sha2("c.value", 256).alias("sha256"), F.col("c.before").alias("context")
    )


def redact(documents: DataFrame, forest: list[Tree], least: float = 0.5) -> DataFrame:
    """The documents with every secret in their text replaced by a mask; all rows and columns stay."""
    text = F.col("text")
    masked = F.transform(judged(text, forest), lambda c: F.when(c["score"] >= least, F.lit(MASK)).otherwise(c["value"]))
    joined = F.array_join(F.zip_with(F.split(text, VALUE, -1), masked, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return documents.withColumn("text", F.when(text.rlike(VALUE), joined).otherwise(text))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, judged by a forest trained on the corpus's self-labelled findings."""
    documents = read_table(spark, folder, "documents")
    return scan(documents, train_forest(self_labelled(documents)))
