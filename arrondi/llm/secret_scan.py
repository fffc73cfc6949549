"""Search for secrets in texts, with a random forest that sorts out false findings.

A pattern finds long strings that could be keys or tokens. What they look like and the words
around them decide which are secrets: length, changes between kinds of characters, how much
of the string is made of dictionary words, whether it is a path, and what stands before it.
The forest learns this from labelled findings. Everything runs as Spark SQL functions and
Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.session import broadcast_if_small

# A string of 16 or more characters used in keys, with a digit among the first 64. "=" only ends one: in name=value, the name isn't part of it.
CANDIDATE = r"(?=[A-Za-z0-9+/_.-]{0,64}[0-9])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{15,}={0,2}"
# Common parts of names, words that announce a secret, and words that announce something else.
DICTIONARY = ("access", "address", "admin", "build", "change", "class", "client", "config", "data", "default", "document", "example", "file", "image", "index", "item", "key", "list", "local", "main", "model", "module", "name", "number", "order", "page", "path", "product", "release", "report", "sample", "server", "service", "session", "source", "system", "table", "test", "text", "token", "user", "value", "version", "window")
SECRET_WORDS = ("api", "apikey", "auth", "authorization", "bearer", "credential", "key", "passwd", "password", "private", "pwd", "secret", "token")
OTHER_WORDS = ("checksum", "commit", "digest", "etag", "hash", "href", "id", "image", "md5", "order", "phone", "request", "revision", "sha1", "sha256", "trace", "url", "uuid", "version")
FEATURES = ["length", "changes", "digits", "variety", "dictionary", "path", "secret_word", "other_word", "assigned"]
TRAINING_FINDINGS = 4_000
SECRET_SCORE = 0.5


def find_candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, value, before, after): every candidate with the three words before and the one after it.

    Text without spaces, such as compact JSON, can hold several candidates in a word. There, a
    candidate and the text between two of them count as words.
    """
    words = F.split(F.col(text_col), r"[\s|]+")

    def near(i, cut):
        values, between = cut["values"], cut["between"]
        first = F.concat_ws(" ", F.slice(words, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), between[0])
        after = F.coalesce(F.get(words, i + 1), F.lit(""))
        return F.transform(
            values,
            lambda value, k: F.struct(
                value.alias("value"),
                F.when(k == 0, first).otherwise(F.concat_ws(" ", F.get(between, k - 1), F.get(values, k - 1), F.get(between, k))).alias("before"),
                F.when(k == F.size(values) - 1, after).otherwise(F.get(between, k + 1)).alias("after"),
            ),
        )

    # The array of one struct has a word cut once, not again for each of its candidates.
    cut = lambda w: F.array(F.struct(F.regexp_extract_all(w, F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split(w, CANDIDATE).alias("between")))
    long = F.transform(words, lambda w, i: F.when((F.length(w) > 15) & w.rlike(CANDIDATE), F.flatten(F.transform(cut(w), lambda c: near(i, c)))))
    found = F.flatten(F.filter(long, lambda x: x.isNotNull()))
    return docs.where(F.col(text_col).rlike(CANDIDATE)).select(F.col(id_col).alias("id"), F.explode(found).alias("found")).select("id", "found.*")


def with_features(candidates: DataFrame) -> DataFrame:
    """Add the columns of FEATURES to candidates."""
    value, before = F.col("value"), F.lower("before")
    has = lambda words: before.rlike(r"(^|[^a-z0-9])(" + "|".join(words) + r")([^a-z0-9]|$)").cast("double")
    share = lambda rest: 1 - F.length(rest) / F.length(value)
    return candidates.withColumns(
        {
            "length": F.length(value).cast("double"),
            "changes": F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) / F.length(value),
            "digits": share(F.regexp_replace(value, "[0-9]", "")),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(64)),
            "dictionary": share(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")),
            "path": F.regexp_count(value, F.lit("[/.]")).cast("double"),
            "secret_word": has(SECRET_WORDS),
            "other_word": has(OTHER_WORDS),
            "assigned": before.rlike("[=:]\\s*[\"']?\\s*$").cast("double"),
        }
    )


def example_findings(spark: SparkSession, rows: int = TRAINING_FINDINGS) -> DataFrame:
    """Made-up labelled findings (value, before, after, label) for use without a reviewed list of one's own.

    Half are random keys in several alphabets after a word that announces them; the others are
    checksums, ids, numbers, file paths, addresses and names after words that announce those.
    """
    pick = lambda words, salt: F.element_at(F.array(*map(F.lit, words)), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(words))).cast("int") + 1)
    random = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(random)), "[^A-Za-z0-9]", "")
    size = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(25)).cast("int") + 20
    name = F.concat_ws("_", pick(DICTIONARY, 2), pick(DICTIONARY, 3), pick(DICTIONARY, 4), F.col("id") % 100)
    path = F.concat(F.lit("/"), pick(DICTIONARY, 5), F.lit("/"), pick(DICTIONARY, 6), F.lit("/"), name, F.lit(".html"))
    number = F.substring(F.regexp_replace(random, "[a-f]", ""), 1, 18)
    kind = F.col("id") % 12
    key = F.when(kind < 2, F.substring(random, 1, 40)).when(kind < 3, F.upper(F.substring(base64, 1, 20))).when(kind < 4, F.left(random, size)).otherwise(F.left(base64, size))
    other = (
        F.when(kind == 6, F.substring(random, 1, 40)).when(kind == 7, F.substring(random, 1, 32)).when(kind == 8, number).when(kind == 9, path).when(kind == 10, name)
        .otherwise(F.concat(name, F.lit(".example.org")))
    )
    secret = kind < 6
    announced = F.concat(F.when(secret, pick(SECRET_WORDS, 7)).otherwise(pick(OTHER_WORDS, 8)), pick([" = \"", ": ", "=", " "], 9))
    lead = F.when(~secret & (F.xxhash64("id", F.lit(10)) % 2 == 0) & (kind > 7), F.lit("see the ")).otherwise(announced)
    found = spark.range(rows).select(F.when(secret, key).otherwise(other).alias("value"), lead.alias("before"), F.lit("").alias("after"), secret.cast("double").alias("label"))
    return found


def fit_findings(labelled: DataFrame) -> PipelineModel:
    """Learn from findings (value, before, after, label) which are secrets (1) and which aren't (0).

    Rows with a null value or label are ignored.
    """
    rows = with_features(labelled.where("value is not null and label is not null").fillna("", ["before", "after"]))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=1, probabilityCol="probability")
    return PipelineModel([ready, forest.fit(ready.transform(rows))])


def _scored(candidates: DataFrame, model: PipelineModel) -> DataFrame:
    scored = model.transform(with_features(candidates))
    return scored.select("id", "value", "before", vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per candidate: the id, value, before, score, is_secret.

    ``labelled`` holds reviewed findings; without it, made-up examples are learned. A string
    that repeats in a text is found each time. Null and empty texts have no findings; rows that
    repeat have theirs repeated, and a null id stays null. Other columns are ignored.
    """
    model = fit_findings(example_findings(docs.sparkSession) if labelled is None else labelled)
    found = _scored(find_candidates(docs, id_col, text_col), model)
    return found.withColumnRenamed("id", id_col).withColumn("is_secret", F.col("score") >= SECRET_SCORE)


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mask``; all rows and columns stay.

    A row with a null id shares the findings of all such rows.
    """
    secrets = find_secrets(docs, labelled, id_col, text_col).where("is_secret").groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("value").alias("_secrets"))
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest_first, F.col(text_col), lambda text, secret: F.replace(text, secret, F.lit(mask)))
    joined = docs.join(broadcast_if_small(secrets, 500_000), docs[id_col].eqNullSafe(F.col("_id")), "left")
    return joined.withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(masked)).select(*docs.columns)
