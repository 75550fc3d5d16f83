"""Secrets in texts: key-like strings and values of credentials, judged by a random forest.

Everything runs in Spark's own expressions and its forest. The forest removes
false positives by the length of a candidate, its changes between kinds of
characters, how much of it common words cover, whether it stands in a path, and
the words around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.labelled import bounded
from tenderflow.llm.tables import stored, text_key

KEY = "[A-Za-z0-9+/_=-]{16,}"
# Without author and authority, but with authorization.
NAMES = "(?:token|secret|passw|credential|api.?key|access.?key|private.?key|auth(?!or(?!i[sz])))"
CREDENTIAL = f"(?i){NAMES}"
# A credential name, the characters around it and what stands between it and its value.
# Names part a run of characters, so that each run is read once, however long it is.
ASSIGNMENT = (
    rf"(?i:(?<![A-Za-z0-9+/_=-])(?:(?!{NAMES})[A-Za-z0-9+/_=-])*+{NAMES}(?:(?!{NAMES})[A-Za-z0-9_-])*+"
    rf"(?:(?:[+/](?:(?!{NAMES})[A-Za-z0-9+/_-])*+)?{NAMES}(?:(?!{NAMES})[A-Za-z0-9_-])*+)*+"
    r"""["'`]?[ \t]*+[:=]{1,3}>?[ \t]*+(?:(?:bearer|basic)[ \t]+)?)"""
)
QUOTED = "|".join(rf"{q}(?!{q})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+(?={q})" for q in "\"'`")
UNQUOTED = r"""[^\s"'`]*[^\s"'`,;.)\]}>]"""
CANDIDATE = f"({ASSIGNMENT})(?:{QUOTED}|{UNQUOTED})|{KEY}"
DICTIONARY_WORDS = 200
FIT_ROWS = 20_000
TREES, DEPTH = 20, 6
MASK = "[secret]"

CHARACTERS = ["size", "digits", "capitals", "signs", "hex", "changes", "covered"]
SURROUNDINGS = ["in_path", "example", "credential", "assigned", "quoted"]


def dictionary(docs: DataFrame) -> list[str]:
    """The most frequent words of three letters or more in all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.where("length(word) >= 3").groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def _left(value: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(value, pattern, ""))


def _found() -> Column:
    """The candidates of ``text`` in order: each ``value``, and the name and signs that lead to it."""

    def parts(whole: Column, assignment: Column) -> Column:
        value = F.regexp_replace(F.substr(whole, F.length(assignment) + 1), "^[\"'`]", "")
        return F.struct(F.left(whole, F.length(whole) - F.length(value)).alias("lead"), value.alias("value"))

    return F.zip_with(*(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(k)) for k in (0, 1)), parts)


def candidates(docs: DataFrame, words: list[str]) -> DataFrame:
    """Every candidate with its place among those of its text and what the forest looks at."""
    source = F.col("source") if "source" in docs.columns else F.lit("")
    rows = docs.select("doc_id", text_key().alias("text_key"), source.cast("string").alias("source"), "text").where(F.col("text").rlike(CANDIDATE))
    between = F.transform(F.split("text", CANDIDATE, -1), lambda p: F.struct(F.right(p, F.lit(40)).alias("end"), F.left(p, F.lit(3)).alias("start")))
    rows = rows.select("doc_id", "text_key", "source", _found().alias("found"), between.alias("between"))
    pairs = F.transform(
        "found",
        lambda c, i: F.struct(c["value"].alias("value"), F.right(F.concat(F.get("between", i)["end"], c["lead"]), F.lit(40)).alias("before"), F.get("between", i + 1)["start"].alias("after")),
    )
    rows = rows.select("doc_id", "text_key", "source", F.posexplode(pairs).alias("place", "c")).select("doc_id", "text_key", "source", "place", "c.*")
    size = F.length("value")
    kinds = F.regexp_replace(F.regexp_replace("value", "[AEIOUaeiou]", "v"), "[0-9]", "9")
    kinds = F.regexp_replace(F.regexp_replace(kinds, "[b-df-hj-np-tw-z]", "c"), "[B-DF-HJ-NP-TV-Z]", "C")
    word_pattern = "(?i)(" + "|".join(sorted(words, key=lambda w: (-len(w), w))) + ")"
    covered = 1 - _left(F.col("value"), word_pattern) / size if words else F.lit(0.0)
    numbers = {
        "size": size,
        "digits": 1 - _left(F.col("value"), "[0-9]") / size,
        "capitals": 1 - _left(F.col("value"), "[A-Z]") / size,
        "signs": 1 - _left(F.col("value"), "[^A-Za-z0-9]") / size,
        "hex": 1 - _left(F.col("value"), "[0-9a-fA-F]") / size,
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / size,
        "covered": covered,
        "in_path": F.col("before").rlike(r"(/|://\S*|\.)$") | F.col("value").rlike("/.*/"),
        "example": F.lower("source").rlike("test|example|sample|fixture|mock"),
        "credential": F.col("before").rlike(CREDENTIAL),
        "assigned": F.col("before").rlike(r"""(?i)[=:]>?\s*((bearer|basic)\s+)?["'`]?$"""),
        "quoted": F.col("before").rlike("""["'`]$""") & F.col("after").rlike("""^["'`]"""),
    }
    return rows.select("doc_id", "text_key", "place", "value", *(F.coalesce(v.cast("double"), F.lit(0.0)).alias(n) for n, v in numbers.items()))


def plain_findings(rows: DataFrame) -> DataFrame:
    """Label the candidates that need no judgement.

    A mixed value assigned to a credential name is a secret; a value of letters
    or digits alone with no such name near it is none.
    """
    mixed = (F.col("digits") > 0) & (F.col("digits") + F.col("signs") < 1)
    secret = mixed & (F.col("credential") + F.col("assigned") == 2) & (F.col("example") == 0)
    plain = ~mixed & (F.col("credential") + F.col("assigned") == 0)
    return rows.withColumn("label", F.when(secret, 1.0).when(plain, 0.0)).where("label is not null")


def training_rows(known: DataFrame) -> DataFrame:
    """At most ``FIT_ROWS`` candidates of each ``label``, half of them without their surroundings.

    They are chosen by where they stand, so that candidates that look alike don't
    enter or leave together.
    """
    where = ["doc_id", "text_key", "place"]
    sample = reduce(DataFrame.union, [bounded(known.where(F.col("label") == k), FIT_ROWS, *where) for k in (0.0, 1.0)])
    alone = F.pmod(F.xxhash64(F.lit("alone"), *where), F.lit(2)) == 0
    surroundings = [F.when(alone, 0.0).otherwise(F.col(s)).alias(s) for s in SURROUNDINGS]
    return sample.select("label", *CHARACTERS, *surroundings)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Score every candidate secret of every text.

    Takes ``doc_id`` and ``text`` and, if there is one, ``source``, a path or
    name. ``findings`` are labelled candidates: ``doc_id``, ``place`` and ``label``
    (1 for a secret); without them, the plain cases of the texts themselves are
    the labels. At most ``FIT_ROWS`` of each label are used. Half of these are
    shown to the forest without their surroundings, so that it also learns to
    judge a value alone.

    Returns ``doc_id``, ``place`` (from 0, in the order of the text), ``value``,
    ``score``, ``is_secret`` and ``text_key``, which tells texts with the same id
    apart. Null and empty texts have no candidates; rows repeat as often as their
    documents. With one label only, no forest can be
    fitted and the rule for plain cases decides.
    """
    rows = stored(candidates(docs, dictionary(docs)), "secret-candidates")
    known = rows.join(findings.select("doc_id", "place", "label"), ["doc_id", "place"]) if findings is not None else plain_findings(rows)
    features = [*CHARACTERS, *SURROUNDINGS]
    sample = stored(training_rows(known.withColumn("label", F.col("label").cast("double"))), "secret-findings")
    if sample.select("label").distinct().count() < 2:
        rule = (F.col("credential") + F.col("assigned") == 2) & (F.col("digits") > 0)
        return rows.select("doc_id", "place", "value", rule.cast("double").alias("score"), rule.alias("is_secret"), "text_key")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=3).fit(assembler.transform(sample))
    scored = forest.transform(assembler.transform(rows))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "place", "value", score.alias("score"), (score >= 0.5).alias("is_secret"), "text_key")


def mask_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """The documents with every secret of theirs replaced by a mark.

    Takes the result of ``find_secrets``. Texts that share a ``doc_id``, or have
    none, are each masked by their own secrets. Each is replaced in its place, and
    a key-like one wherever else it stands; a short one may also be a plain word.
    Where one secret holds another, the longer one is replaced first.
    """
    values = secrets.where("is_secret").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    long = F.when(F.col("value").rlike(KEY), F.col("value"))
    values = values.agg(F.collect_set(long).alias("_values"), F.collect_set("place").alias("_places"))
    longest_first = F.expr("array_sort(_values, (a, b) -> length(b) - length(a))")
    values = values.withColumn("_values", longest_first)
    # Other columns of the documents stay in a struct, where their names can't clash with these.
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_doc_id"), "text", text_key().alias("_text_key"))
    rows = rows.join(values, F.col("_doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    none = F.array().cast("array<string>")
    shown = F.transform(_found(), lambda c, i: F.concat(c["lead"], F.when(F.array_contains("_places", i), F.lit(MASK)).otherwise(c["value"])))
    between = F.split("text", CANDIDATE, -1)
    in_place = F.array_join(F.transform(between, lambda p, i: F.concat(p, F.coalesce(F.get(shown, i), F.lit("")))), "")
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(in_place)
    masked = F.aggregate(F.coalesce("_values", none), text, lambda t, v: F.replace(t, v, F.lit(MASK)))
    return rows.select(F.col("_doc").withField("text", masked).alias("_doc")).select("_doc.*")
