"""Credentials in texts, with false alarms removed by a random forest.

Long runs of letters and digits are candidates, and so is whatever is assigned to a credential's
name. Most are no secrets: card numbers, ids, words. A random forest trained on labelled findings tells them apart by length, changes
between kinds of characters, the share that dictionary words cover, the path that the text came
from, and neighbouring words. The trees are turned into one SQL expression, so that texts are
scanned where they lie, without a join and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.llm.tables import written

CREDENTIAL_WORDS = "token|secret|passw(?:or)?d|passwd|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
# Runs of 16 or more characters with a digit among them.
LONG_RUN = r"(?<![A-Za-z0-9_/+\-])(?=[A-Za-z_/+\-]*+[0-9])[A-Za-z0-9_/+\-]{16,}+={0,2}"
# Quoted or unbroken values of 6 or more characters after a credential's name and an assignment.
_OPENING = r"[:=]\s{0,2}[\x22\x27\x60]?"
ASSIGNED = (rf"(?<={_OPENING})(?<=(?i:{CREDENTIAL_WORDS})[\x22\x27\x60]?\s{{0,2}}[:=]?{_OPENING})"
            r"(?:(?<=\x22)[^\x22\n]{6,}+(?=\x22)|(?<=\x27)[^\x27\n]{6,}+(?=\x27)|[^\s\x22\x27\x60,;<>()\[\]{}]{6,}+)")
# The text up to the next candidate, and the candidate; the last one is empty.
NEXT_CANDIDATE = rf"(?s)(.*?)({ASSIGNED}|{LONG_RUN}|\z)"
# Characters before and after a candidate that count as its neighbourhood.
NEIGHBOURHOOD = 40

HARMLESS_WORDS = "example|sample|dummy|test|placeholder|changeme|sha1|sha256|md5|checksum|commit|digest|uuid"
EXAMPLE_PATHS = "test|example|sample|fixture|mock|doc"

FEATURES = ("length", "transitions", "distinct", "digits", "coverage", "assigned", "credential",
            "harmless", "example_path", "path_depth")


def _sql_text(value: str) -> str:
    return "r'" + value.replace("'", ".") + "'"


def dictionary(docs: DataFrame, text: str = "text", words: int = 400) -> list[str]:
    """The ``words`` most frequent words of 4 to 8 letters, counted over all texts."""
    found = (docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\b([a-z]{4,8})\b"))).alias("word"))
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect())
    return sorted((r.word for r in found), key=lambda w: (-len(w), w))


def findings(text: str, path: str | None, known_words: list[str]) -> Column:
    """The candidates of a text with their features, as an array of structs.

    Every occurrence of a value is a finding of its own, with the text ``between`` it and the one
    before. The last element has no value, only the rest of the text. A null text has none.
    """
    path_text = f"lower(coalesce(cast(`{path}` as string), ''))" if path else "''"
    covered = f"regexp_replace(lower(v), {_sql_text('|'.join(known_words) or '(?!)')}, '')"
    kinds = "regexp_replace(regexp_replace(regexp_replace(v, '[a-z]', 'a'), '[A-Z]', 'B'), '[0-9]', '0')"
    between, values = (f"regexp_extract_all(`{text}`, {_sql_text(NEXT_CANDIDATE)}, {group})" for group in (1, 2))
    pieces = f"zip_with({between}, {values}, (b, v) -> struct(b as between, v as value))"
    # A neighbourhood reaches over the candidate before or after, but not further.
    near = f"""transform(array({pieces}), p -> transform(p, (f, i) -> struct(f.value as value, f.between as between,
        lower(right(concat(if(i > 0, p[i - 1].value, ''), f.between), {NEIGHBOURHOOD})) as before,
        lower(left(if(i + 1 < size(p), concat(p[i + 1].between, p[i + 1].value), ''), {NEIGHBOURHOOD})) as after)))[0]"""
    return F.expr(f"""transform({near}, f -> struct(f.value as value, f.between as between,
        cast(length(f.value) as double) as length,
        (length(f.value) - length(regexp_replace({kinds.replace('(v,', '(f.value,')}, r'(.)\\1+', '$1')))
            / greatest(1, length(f.value)) as transitions,
        size(array_distinct(split(f.value, ''))) / greatest(1, length(f.value)) as distinct,
        length(regexp_replace(f.value, '[^0-9]', '')) / greatest(1, length(f.value)) as digits,
        1 - length({covered.replace('lower(v)', 'lower(f.value)')}) / greatest(1, length(f.value)) as coverage,
        cast(f.before rlike r'[:=]\\s*[\\x22\\x27\\x60]?$' as double) as assigned,
        cast(f.before rlike r'({CREDENTIAL_WORDS})\\W*$' as double) as credential,
        cast(concat(f.before, ' ', f.after) rlike r'(?<![\\w.@])({HARMLESS_WORDS})(?![\\w.])' as double) as harmless,
        cast({path_text} rlike r'({EXAMPLE_PATHS})' as double) as example_path,
        cast(length({path_text}) - length(replace({path_text}, '/', '')) as double) as path_depth))""")


def first_labels() -> Column:
    """Labels for findings that nobody has reviewed: 1, 0, or null where the case isn't clear.

    What is assigned to a credential's name is a secret if it has at least 20 characters, or digits
    among others. A number, a plain word, a run that dictionary words mostly cover, and a value
    called an example are not.
    """
    plain_word = F.col("value").rlike("^[A-Za-z][a-z]{0,18}[.!?]?$")
    return (F.when((F.col("digits") == 1) | (F.col("coverage") > 0.6) | (F.col("harmless") == 1) | plain_word, 0)
            .when((F.col("credential") == 1) & (F.col("assigned") == 1)
                  & ((F.col("length") >= 20) | (F.col("digits") > 0)), 1))


@dataclass(frozen=True)
class Forest:
    """A trained forest: each tree as a SQL expression over the fields of a finding ``f``."""

    known_words: list[str]
    trees: list[str]

    @property
    def score(self) -> str:
        return f"(({') + ('.join(self.trees)})) / {float(len(self.trees))}"


def _tree_sql(node) -> str:
    if node.subtreeDepth() == 0:
        return f"{node.prediction()}D"
    split = node.split()
    name = FEATURES[split.featureIndex()]
    return (f"CASE WHEN f.{name} <= {split.threshold()!r}D THEN {_tree_sql(node.leftChild())} "
            f"ELSE {_tree_sql(node.rightChild())} END")


def train(labelled: DataFrame, known_words: list[str], label: str = "label", most_rows: int = 20_000,
          trees: int = 20, depth: int = 5, seed: int = 5) -> Forest:
    """Trains a forest from findings (one in each row) with a label of 1 for secrets, else 0.

    About ``most_rows`` are used, chosen by a hash of the value; rows without a label aren't.
    If only one label occurs, every finding gets it; without any, none is a secret.
    """
    rows = labelled.where(F.col(label).isNotNull())
    sizes = {int(r[0]): r[1] for r in rows.groupBy(label).count().collect()}
    if len(sizes) < 2:
        return Forest(known_words, [f"{float(max(sizes, default=0))}D"])
    draw = F.pmod(F.xxhash64("value"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = rows.where(draw < most_rows / sum(sizes.values())).select(*FEATURES, F.col(label).cast("double").alias("label"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    return Forest(known_words, [_tree_sql(t._call_java("rootNode")) for t in model.trees])


def scan(df: DataFrame, forest: Forest, text: str = "text", path: str | None = "source") -> DataFrame:
    """Adds ``findings``: each candidate's value, place (from 1), features and ``score``.

    The score is the share of trees that take it for a secret. A column already named
    ``findings`` is replaced.
    """
    fields = ", ".join(f"f.{c} as {c}" for c in FEATURES)
    places = """aggregate(findings, struct(1 as next, cast(array() as array<int>) as places),
        (s, f) -> struct(s.next + length(f.between) + length(f.value) as next,
                         array_append(s.places, s.next + length(f.between)) as places), s -> s.places)"""
    return (df.withColumn("findings", findings(text, path, forest.known_words))
            .withColumn("findings", F.expr(f"""filter(zip_with(findings, {places}, (f, place) ->
                struct(f.value as value, place as place, {fields}, {forest.score} as score)), f -> f.value <> '')""")))


def redact(df: DataFrame, forest: Forest, text: str = "text", path: str | None = "source",
           least_score: float = 0.5, mask: str = "<secret>") -> DataFrame:
    """The same rows with ``mask`` in place of every secret; texts without one don't change.

    Each occurrence is judged and masked where it stands. All other columns stay as they are,
    whatever their names.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(text).alias("text"), *([F.col(path).alias("path")] if path else []))
    found = rows.withColumn("findings", findings("text", "path" if path else None, forest.known_words))
    masked = F.expr(f"""array_join(transform(findings, f -> concat(f.between,
        if(f.value <> '' and {forest.score} >= {least_score}, '{mask}', f.value))), '')""")
    return found.select(*[masked.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns])


def forest_for(docs: DataFrame, text: str = "text", path: str | None = "source", key: str = "doc_id",
               texts: int = 50_000) -> Forest:
    """A forest for texts whose findings nobody has labelled, from :func:`first_labels`.

    The findings come from about ``texts`` texts, chosen by a hash of ``key``.
    """
    words = dictionary(docs, text)
    total = docs.count()
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    found = written(docs.where(draw < texts / max(total, 1))
                    .select(F.explode(findings(text, path, words)).alias("f")).select("f.*").where("value <> ''"))
    return train(found.withColumn("label", first_labels()), words)
