"""Secrets in texts: candidates by pattern, then a random forest that removes false positives.

Candidates are all values assigned to a name like "password" or "token", all that starts like a known kind of key, and
any long run of key-like characters with a digit. These also take in placeholders, expressions, checksums, versions and
file names. A forest trained on labelled findings tells them apart by length, kinds of character, words in the candidate,
whether it is part of a path, and the words around it. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Twelve or more letters, digits and signs of common encodings, at least one of them a digit.
LONG_KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+={0,2}"

#: What keys of well-known services start with.
PREFIXES = r"(?:A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[a-z]-|sk-|[rsp]k_(?:live|test)_|npm_|pypi-|hf_|shpat_|SG\.|ya29\.|eyJ)"
KNOWN_KEY = rf"(?<![A-Za-z0-9]){PREFIXES}[A-Za-z0-9+/_.=~-]*[A-Za-z0-9+/_=~-]"

SECRET_NAMES = r"secret|token|passw|passphrase|passcode|pwd|api.?key|access.?key|auth(?!or(?!i))|credential|private.?key|signing|client.?key|encryption.?key"
#: An assignment sign with what may stand between it and the value, and the same after a secret-like name.
_SIGN = r"[=:]>?\s{0,20}(?:(?i:bearer|basic|token)\s{1,3})?\\?[\"'`]?"
ASSIGNED = rf"(?i:{SECRET_NAMES})[\w.-]{{0,40}}[\"'`\\\[\])]{{0,4}}(?:\s?:\s?[\w.\[\]]{{1,20}})?\s{{0,20}}[:!=]{{0,2}}{_SIGN}"
#: A quoted value reaches to its closing quote; another one to a blank, quote, ";" or "&", without the punctuation before it.
_QUOTED = "|".join(rf"(?<=\\{q})[^{q}\\\r\n]++(?=\\{q})|(?<={q})(?:[^{q}\\\r\n]++|\\.)++(?={q})" for q in "\"'`")
_BARE = r"(?!\\[\"'`])[^\s\"'`;&]*[^\s\"'`;&,.)\]}]"

#: The first look back is short and spares most places the second.
CANDIDATE = rf"(?<={_SIGN})(?<={ASSIGNED})(?:{_QUOTED}|{_BARE})|{KNOWN_KEY}|{LONG_KEY}"

#: Words often found in names, paths and placeholders but not in keys.
NAME_WORDS = (
    "account admin api app archive asset backup banner batch build cache change client commit config copy count data "
    "date debug default demo deploy dev doc draft email example export figure file final font front global group guide "
    "head here home host icon image img import index info input internal item job large lib line link list local log "
    "main manual map media menu message model module name new number old order output page panel part password photo "
    "placeholder plan port preview print prod product profile project public query read release report request result "
    "sample schema screen script section server service session size small source stage start state static store style "
    "system table task team temp template test text theme thumb title token total update upload user value version "
    "video view web week width window word work write year your"
).split()
SECRET_WORDS = r"secret|token|passw|pwd|api.?key|access.?key|auth|credential|private|bearer|signing|client.?key"
#: Words of the kind people choose for passwords, and what follows a secret-like name without being a secret.
CHOSEN_WORDS = "summer winter dragon monkey sunshine shadow coffee tiger purple horse battery correct rocket banana castle welcome soccer thunder".split()
NOT_VALUES = (
    "the a is are was to of and for in required optional none None null nil true false str string String int bytes bool any undefined see not must "
    "expired invalid missing valid Bearer Basic getpass( get_token( os.environ[ os.getenv( request.form.get( config.token self.token user.password "
    "settings.SECRET_KEY $PASSWORD $TOKEN ${TOKEN ${DB_PASSWORD {{ $1 %s"
).split()
PLACEHOLDERS = "<password> <token> <your-key> ******** ****** xxxxxxxx ... ${PASSWORD} ${API_TOKEN} {{token}} %s {} your_password your-token YOUR_API_KEY password token secret".split()
HARMLESS_WORDS = r"commit|sha-?\d*\b|checksum|digest|hash|md5|uuid|guid|etag|version|revision|build|release|order|invoice|isbn|phone|trace|request|\bid\b"

FEATURES = [
    "length", "changes", "digits", "capitals", "hex", "variety", "vowel_pairs", "words", "path", "assigned", "quoted", "secret_near", "harmless_near",
    "signs", "blanks", "code", "named", "known",
]


def _found(text: Column, pattern: str, before: Column) -> Column:
    """Array of the matches in ``text``, each with the text on either side; ``before`` is what stands before ``text``."""
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(values, between, F.slice(between, 2, F.size(between)), F.concat(F.array(before), values), F.concat(F.array(F.lit("")), between))
    parts = parts.cast("array<struct<value: string, ahead: string, after: string, previous: string, earlier: string>>")
    return F.transform(
        F.filter(parts, lambda x: x["value"].isNotNull()),
        lambda x: F.struct(x["value"].alias("value"), F.right(F.concat(x["earlier"], x["previous"], x["ahead"]), F.lit(40)).alias("before"), F.left(x["after"], F.lit(20)).alias("after")),
    )


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` (``doc_id``, ``text``) with its number in the text and the text on either side.

    A long key inside a longer value, such as a link, is a candidate as well and follows that value.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).where(F.col("text").rlike(CANDIDATE))
    inside = lambda x: F.filter(_found(x["value"], LONG_KEY, x["before"]), lambda y: y["value"] != x["value"])
    found = F.flatten(F.transform(_found(F.col("text"), CANDIDATE, F.lit("")), lambda x: F.concat(F.array(x), inside(x))))
    rows = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(found).alias("place", "found"))
    return rows.select("doc_id", "text_key", "place", "found.*")


def _share(pattern: str, of: Column) -> Column:
    return F.regexp_count(of, F.lit(pattern)) / F.greatest(F.length(of), F.lit(1))


def featured(rows: DataFrame) -> DataFrame:
    """Adds the forest's inputs to rows with ``value``, ``before`` and ``after``."""
    value, before, after = F.col("value"), F.lower("before"), F.col("after")
    rest = F.regexp_replace(F.lower(value), "|".join(sorted(NAME_WORDS, key=len, reverse=True)), "")
    return rows.withColumns(
        {
            "length": F.length(value).cast("double"),
            "changes": _share(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]", value),
            "digits": _share("[0-9]", value),
            "capitals": _share("[A-Z]", value),
            "hex": _share("[0-9a-fA-F]", value),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
            "vowel_pairs": _share("(?i)[aeiou](?=[b-df-hj-np-tv-z])", value),
            "words": 1 - F.length(rest) / F.length(value),
            "path": (before.rlike(r"[/\\.]$|://\S*$") | after.rlike(r"^[./\\][a-z0-9]") | value.contains("/") & value.rlike("[a-z]{4,}/")).cast("double"),
            "assigned": before.rlike(r"(=|:|=>)\s*[\"'`]?$").cast("double"),
            "quoted": before.rlike("[\"'`]$").cast("double"),
            "secret_near": before.rlike(SECRET_WORDS).cast("double"),
            "harmless_near": before.rlike(HARMLESS_WORDS).cast("double"),
            "signs": _share(r"[^A-Za-z0-9\s]", value),
            "blanks": _share(r"\s", value),
            "code": value.rlike(r"^[$<{%]|^[A-Za-z_][\w.]*[(\[]|^[a-z_]+\.[A-Za-z_.]+$|^(.)\1*$").cast("double"),
            "named": before.rlike(f"{ASSIGNED}$").cast("double"),
            "known": value.rlike(f"^{PREFIXES}").cast("double"),
        }
    )


def example_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to start from where a team has none of its own: ``value``, ``before``, ``after``, ``secret``.

    All are made up: keys and passwords in the places where they leak, and checksums, ids, versions, file names and
    placeholders in theirs. Values come from hashes of the row number.
    """
    digest = F.sha2(F.concat(F.lit("finding "), F.col("id").cast("string")), 512)
    coded = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")
    pick = lambda *options: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id"), F.lit(len(options))) + 1).cast("int"))
    word = lambda k: F.element_at(F.array(*map(F.lit, NAME_WORDS)), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(NAME_WORDS))) + 1).cast("int"))
    short = lambda n: F.left(digest, F.lit(n))
    names = pick("token", "api_key", "secret", "password", "access_key", "auth_token", "client_secret", "private_key")
    keys = pick(" = \"", ": \"", "=", ": '", "='", "\": \"")
    quoted = pick(" = \"", ": \"", "=\"", "\": \"")
    chosen = lambda k: F.element_at(F.array(*map(F.lit, CHOSEN_WORDS)), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(CHOSEN_WORDS))) + 1).cast("int"))
    kinds = [  # value, before, after, secret
        (short(40), F.concat(names, keys), '"', 1),
        (short(32), F.concat(names, keys), '"', 1),
        (F.left(coded, F.lit(40)), F.concat(names, keys), '"', 1),
        (F.left(coded, F.lit(24)), F.concat(names, keys), "'", 1),
        (F.concat(F.lit("AKIA"), F.upper(F.left(coded, F.lit(16)))), F.concat(F.lit("access key"), keys), "", 1),
        (F.concat(pick("ghp_", "sk-", "xoxb-", "glpat-"), F.left(coded, F.lit(36))), pick("", "bearer ", "use ", "key "), " ", 1),
        (short(64), F.concat(names, keys), '"', 1),
        (short(40), pick("commit ", "revision ", "merged in ", "see commit "), " ", 0),
        (short(64), pick("sha256:", "checksum = \"", "digest: ", "hash "), '"', 0),
        (short(32), pick("md5 = \"", "etag: \"", "/assets/img/", "https://files.example.com/"), pick('"', ".png", "/view"), 0),
        (F.concat_ws("-", short(8), F.substring(digest, 9, 4), F.substring(digest, 13, 4), F.substring(digest, 17, 12)), pick("id = \"", "uuid ", "request ", "trace: "), '"', 0),
        (F.concat_ws("_", word(1), word(2), word(3), F.pmod("id", F.lit(100)).cast("string")), pick("", "/static/", "name = \"", "open "), pick("", ".png", '"'), 0),
        (F.concat_ws("_", F.lit("your"), word(1), F.lit("here"), F.pmod("id", F.lit(1000)).cast("string")), F.concat(names, keys), '"', 0),
        (F.translate(short(16), "abcdef", "123456"), pick("order ", "card ", "phone: ", "invoice = \"", "the ", "isbn "), pick(" ", '"'), 0),
        (F.concat(word(1), word(2), F.pmod("id", F.lit(10)).cast("string"), word(3)), pick("the ", "a ", "of ", ""), " ", 0),
    ]
    kinds += [
        (F.concat(F.initcap(chosen(1)), F.pmod("id", F.lit(2100)).cast("string"), pick("!", "#", "$", "?", "@", "")), F.concat(names, keys), pick('"', "'", ""), 1),
        (F.translate(F.left(coded, 8 + F.pmod("id", F.lit(7)).cast("int")), "aeiKLM", "!#%&*?"), F.concat(names, keys), pick('"', "'", ""), 1),
        (F.translate(F.left(coded, 10 + F.pmod("id", F.lit(31)).cast("int")), "0123456789", "qWzXkVjTbR"), F.concat(names, keys), pick('"', "'", ""), 1),
        (F.concat(pick("AKIA", "ASIA"), F.upper(F.translate(short(16), "0123456789", "QRSTUVWXYZ"))), F.concat(pick("", "use ", "key ", "access key = "), pick("", '"')), pick(" ", '"'), 1),
        (F.concat(chosen(1), pick("", "-", "_", "."), chosen(2)), F.concat(names, quoted), '"', 1),
        (chosen(3), F.concat(names, quoted), '"', 1),
        (F.concat_ws(" ", chosen(1), chosen(2), chosen(3), chosen(4)), F.concat(names, quoted), '"', 1),
        (pick(*NOT_VALUES), F.concat(names, pick(": ", " = ", "=", ":")), pick(" ", ")", "]", "\n"), 0),
        (pick(*PLACEHOLDERS), F.concat(names, keys), pick('"', "'", ""), 0),
        (F.concat_ws(" ", pick("Please enter your", "Forgot your", "Invalid", "The"), word(1), word(2), pick("is required", "has expired", "again", "")), F.concat(names, quoted), '"', 0),
        (F.pmod("id", F.lit(5000)).cast("string"), F.concat(pick("max_tokens", "tokens", "token_count", "password_length", "token_id"), pick(" = ", ": ", "=")), pick(" ", ",", "\n"), 0),
        (F.concat(pick("sk-", "hf_", "npm_", "pk_test_"), word(1)), pick("", "the ", "import ", "install "), " ", 0),
    ]
    as_column = lambda x: x if isinstance(x, Column) else F.lit(x)
    made = F.array(*(F.struct(v.alias("value"), as_column(b).alias("before"), as_column(a).alias("after"), F.lit(s).alias("secret")) for v, b, a, s in kinds))
    return spark.range(rows).select(F.element_at(made, (F.col("id") % len(kinds) + 1).cast("int")).alias("made")).select("made.*")


def train(findings: DataFrame, trees: int = 30, depth: int = 8, seed: int = 7) -> PipelineModel:
    """Fit the forest to labelled findings: ``value``, ``before``, ``after`` and ``secret`` (1 or 0)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(featured(findings))


def scan(docs: DataFrame, model: PipelineModel, least: float = 0.5) -> DataFrame:
    """All candidates in the whole texts of ``docs`` with the forest's verdict.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``place`` (number of the candidate in its text), ``value``,
    ``score`` (0 to 1) and ``secret`` (a score of at least ``least``). Null and empty texts have no candidates. Rows
    that repeat are scanned like others.
    """
    scored = model.transform(featured(candidates(docs)))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "text_key", "place", "value", score.alias("score"), (score >= least).alias("secret"))


def _everywhere(value: Column) -> Column:
    """Pattern for a secret in its text: a long one anywhere, a short one by itself, a short word only where it is assigned."""
    literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit("(?<![A-Za-z0-9])"), literal, F.lit("(?![A-Za-z0-9])"))
    assigned = F.concat(F.lit(f"(?<={ASSIGNED})"), literal, F.lit("(?![A-Za-z0-9])"))
    return F.when(F.length(value) >= 12, literal).when(value.rlike("[^A-Za-z]"), alone).otherwise(assigned)


def redact(docs: DataFrame, findings: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of ``findings`` in its texts replaced by ``mask``; other columns stay as they are.

    A secret is masked wherever its text repeats it. Under 12 characters that holds where it stands by itself, and for
    letters alone, which may be an ordinary word, where it is assigned to a secret-like name.
    """
    secrets = findings.where("secret").groupBy(F.col("text_key").alias("_key")).agg(F.collect_set("value").alias("_values"))
    longest_first = F.array_sort("_values", lambda a, b: F.length(b) - F.length(a))
    pattern = F.array_join(F.transform(longest_first, _everywhere), "|")
    clean = F.regexp_replace(F.col("text"), pattern, F.lit(mask.replace("\\", r"\\").replace("$", r"\$")))
    joined = docs.join(secrets, F.xxhash64(docs["text"]) == F.col("_key"), "left")
    return joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)
