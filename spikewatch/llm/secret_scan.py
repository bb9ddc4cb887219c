"""Find credentials in documents and drop false findings with a random forest.

Long mixed runs of letters and digits are candidates, and so is every value
assigned to a credential name. A forest judges each one by its length, its changes between kinds of characters, the share that known
words cover, its path and address signs and the words before it. It learns from
labelled findings. Where nobody has labelled any, those that the text itself
settles serve: values assigned to a credential name or with an issued prefix, and mail or web
addresses. Values that the text settles as secrets keep that verdict.

Everything is built-in column expressions and Spark's own forest; no user
function runs.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.quality_rules import STOP_WORDS, WHITE_SPACE, let
from spikewatch.llm.staging import staged

RUN = r"[A-Za-z0-9+/_.@%~-]{16,}"
# Prefixes that services put on the keys they issue.
ISSUED = r"^(AKIA|ASIA|AIza|ghp_|gho_|ghs_|github_pat_|glpat-|xoxb-|xoxp-|sk_live_|sk-|eyJ)"
CREDENTIAL = r"(?i)(token|secret|passw|pwd|credential|auth|api|access|private|key)"
# A credential name up to its value, and the value: quoted, or up to a space or separator.
ASSIGNMENT = CREDENTIAL + r"""[\w.-]{0,64}["'\]]{0,2}[ \t]*(?::=|=>|==?|:(?!//))[ \t]*"""
VALUE = r"""(?:"[^"\n]+"|'[^'\n]+'|[^\s"',;<>&]+)"""
# Values that name no credential: empty ones and look-ups.
NO_VALUE = r"(?i)^(null|none|nil|true|false|undefined|\W*|\$\{?\w+}?|[\w.]+[(\[].*)$"
# A password in a web address: after the user's name, up to the host.
LOGIN = r"://[^\s/:@]*:([^\s/@]+)@"
# Names that only credentials have, up to the value; others, such as `key`, also stand in prose.
TOLD = (r"""(?i)(passw(or)?[dt]|passphrase|pwd|secret|token|credential|(api|access|private|auth)[_.-]?key)(?!s|ary|i)"""
        r"""[\w.-]{0,64}["'\]]{0,2}\s*[:=]\W*$""")

# Words that fill file names, addresses and placeholders.
KNOWN_WORDS = [w for w in STOP_WORDS if len(w) > 2] + (
    "admin archive article asset build cache client config content data default demo docs download email "
    "example file font help home html http https image index info item license list login mail main media "
    "module news number order page photo post product public release report sample script search server "
    "site source static style system test text thumb upload user version video view www"
).split()

FEATURES = ("length", "changes", "digits", "distinct", "known", "path", "address", "named", "assigned", "issued",
            "told", "linked")
#: Labelled findings of each class that the forest learns from, at most.
TRAINING_ROWS = 10_000


def _features(value: Column, before: Column) -> dict[str, Column]:
    n = F.length(value)
    left = F.regexp_replace(F.lower(value), "|".join(sorted(KNOWN_WORDS, key=len, reverse=True)), "")
    return {
        "length": n.cast("double"),
        "changes": F.regexp_count(value, F.lit(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])")) / n,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / n,
        "distinct": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
        "known": 1 - F.length(left) / n,
        "path": F.regexp_count(value, F.lit("[/.]")).cast("double"),
        "address": value.rlike(r"://|^//|@[\w-]+\.\w").cast("double"),
        "named": before.rlike(CREDENTIAL).cast("double"),
        "assigned": before.rlike("[=:]\\W*$").cast("double"),
        "issued": value.rlike(ISSUED).cast("double"),
        "told": before.rlike(TOLD).cast("double"),
        # Inside a web address, under no credential name.
        "linked": (before.rlike(r"://\S*$") & ~before.rlike(CREDENTIAL + r"[\w.-]{0,64}[:=]\W*$")).cast("double"),
    }


def _assigned_values(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, value, before) for every value assigned to a credential name, whatever its length and characters."""
    matches = docs.select(F.col(id_col).alias("id"), F.explode_outer(
        F.regexp_extract_all(text_col, F.lit(ASSIGNMENT + VALUE), 0)).alias("match"))
    parts = matches.select("id", "match", F.regexp_extract("match", "^" + ASSIGNMENT, 0).alias("before"))
    value = F.expr("substring(match, length(before) + 1)")
    value = F.when(value.rlike("^[\"']"), F.expr("substring(match, length(before) + 2, length(match) - length(before) - 2)")
                   ).otherwise(F.regexp_replace(value, r"[.)\]}]+$", ""))
    logins = docs.select(F.col(id_col).alias("id"), F.explode_outer(F.regexp_extract_all(text_col, F.lit(LOGIN), 1)).alias(
        "value"), F.lit("password=").alias("before")).where("value is not null")
    return parts.select("id", value.alias("value"), "before").where(~F.col("value").rlike(NO_VALUE)).unionByName(logins)


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, value, and one column per feature) for every candidate in a text, repeats included."""
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE), "")
    neighbours = lambda w, i: F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1))
    long_words = let(words, lambda w: F.filter(F.transform(w, lambda x, i: F.when(
        (F.length(x) >= 16) & x.rlike("[0-9]"), F.struct(x.alias("word"), neighbours(w, i).alias("before")))),
        lambda x: x.isNotNull()))
    # The outer form: a plain explode first filters on the array's size, computing it twice.
    found = docs.select(F.col(id_col).alias("id"), F.explode_outer(long_words).alias("at")).select(
        "id", "at.before", "at.word", F.explode_outer(F.regexp_extract_all("at.word", F.lit(RUN), 0)).alias("value"))
    found = found.where(F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))
    # The start of the word itself, such as `password=`, counts as one of the words before.
    found = found.select("id", "value", F.concat_ws(" ", "before", F.expr("substring_index(word, value, 1)")).alias("before"))
    found = found.unionByName(_assigned_values(docs, id_col, text_col))
    features = _features(F.col("value"), F.col("before"))
    return found.select("id", "value", *[c.alias(name) for name, c in features.items()])


def _under_a_name() -> Column:
    """Whether a candidate is assigned to a credential name."""
    return (F.col("told") == 1) | ((F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("linked") == 0))


def _settled_secret() -> Column:
    """Whether a candidate's own surroundings show it to be a secret."""
    long_mixed = (F.col("length") >= 16) & (F.col("digits") > 0) & (F.col("digits") < 1)
    return (F.col("address") == 0) & (F.col("known") < 0.5) & (
        (F.col("issued") == 1) | (F.col("told") == 1) | (_under_a_name() & long_mixed))


def settled_labels(candidates: DataFrame) -> DataFrame:
    """Candidates that their own surroundings settle, with a ``label``: 1 for a secret, 0 for none."""
    # A short word or number after a name like `key` or `max_tokens` is none.
    prose = (F.col("told") == 0) & F.col("digits").isin(0.0, 1.0) & (F.col("length") < 16)
    in_address = ((F.col("address") == 1) | (F.col("linked") == 1)) & ~_under_a_name() & (F.col("issued") == 0)
    harmless = in_address | ((F.col("named") == 0) & (F.col("known") >= 0.5)) | prose
    return candidates.withColumn("label", F.when(_settled_secret(), 1.0).when(harmless, 0.0)).where("label is not null")


def train_forest(labelled: DataFrame):
    """A random forest over the feature columns and ``label``, or None unless both classes occur.

    At most ``TRAINING_ROWS`` distinct findings of each class are used, picked
    by hash, so the same table always gives the same forest.
    """
    distinct = labelled.select(*FEATURES, "label", F.xxhash64("value", *FEATURES).alias("pick")).distinct()
    classes = [distinct.where(F.col("label") == x).orderBy("pick").limit(TRAINING_ROWS) for x in (0.0, 1.0)]
    rows = staged(classes[0].unionByName(classes[1]), "labelled_findings")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=6, seed=7)
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))


def judge_candidates(candidates: DataFrame, forest) -> DataFrame:
    """``candidates`` with ``score``, the forest's probability of a secret.

    Without a forest the score is 1 for those that their own surroundings settle as secrets.
    """
    if forest is None:
        return candidates.withColumn("score", _settled_secret().cast("double"))
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)
    return forest.transform(ready).select(*candidates.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, value, score, is_secret) for every distinct candidate of a document.

    ``labelled`` has the columns of :func:`secret_candidates` and ``label``.
    NULL and blank texts hold none. Rows that share an id share their findings;
    findings of rows without an id have a NULL id.
    """
    candidates = staged(secret_candidates(docs, id_col, text_col), "secret_candidates")
    forest = train_forest(settled_labels(candidates) if labelled is None else labelled)
    judged = judge_candidates(candidates, forest)
    if labelled is None:
        judged = judged.withColumn("score", F.when(_settled_secret(), 1.0).otherwise(F.col("score")))
    judged = judged.groupBy("id", "value").agg(F.max("score").alias("score"))
    return judged.select(F.col("id").alias(id_col), "value", "score", (F.col("score") > 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, with every secret in their text replaced by ``mask`` and other columns unchanged.

    Secrets that could also be a common word or number are replaced only where they are assigned.
    """
    def masked_in(text: Column, secret: Column) -> Column:
        quoted = F.concat(F.lit("\\Q"), F.replace(secret, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        assigned = F.concat(F.lit(f"({ASSIGNMENT}[\"']?|://[^\\s/:@]*:)"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
        telling = (F.length(secret) >= 8) & secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
        return F.when(telling, F.replace(text, secret, F.lit(mask))).otherwise(
            F.regexp_replace(text, assigned, F.lit("$1" + mask.replace("\\", "\\\\").replace("$", "\\$"))))

    secrets = staged(find_secrets(docs, None, id_col, text_col).where("is_secret").groupBy(
        F.col(id_col).alias("__id")).agg(F.collect_set(F.struct((-F.length("value")).alias("n"), "value")).alias("__secrets")), "secrets")
    # Longest first: a secret may be part of another.
    ordered = F.transform(F.array_sort("__secrets"), lambda s: s["value"])
    masked = F.aggregate(F.coalesce(ordered, F.array().cast("array<string>")), F.col(text_col),
                         masked_in)
    return docs.join(secrets, docs[id_col].eqNullSafe(F.col("__id")), "left").select(
        *[masked.alias(c) if c == text_col else docs[c] for c in docs.columns])
