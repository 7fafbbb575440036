"""Personal data in texts: exact rules, and weakly supervised spans for what rules can't settle.

Everything here is DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.llm.groups import own_columns
from kauri.sources.tables import read_table

#: What is personal data by its form alone, in the order in which spans with the same start are listed.
#: Runs are matched whole (``++``) and from their beginning only, which finds the
#: same spans in time that grows with the length of the text. ``\G`` is the end of the match before.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap tests that every text with such a span passes.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Candidates that need judgement: two or three capitalised words, and long tokens of letters and digits.
CANDIDATE_PATTERNS = {
    "person": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++(?:\x20\p{Lu}\.)?(?:[\x20-]\p{Lu}\p{Ll}++){1,2}(?![\p{L}\p{N}])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])",
}
#: Words before a candidate that announce it.
CONTEXTS = {
    "person": r"(?i)\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señor|señora|dear|contact|name|named|signed|author|written by|regards|"
              r"sincerely|patient|customer|employee|tenant|colleague|husband|wife|son|daughter|brother|sister)[.:,]?\s*$",
    "secret": r"(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key|credential)s?[\"']?\x20*[:=]\x20*[\"']?$",
}
#: What people do or have, right after a name.
FOLLOWING = (r"^,?\x20(?:(?:was|is|has)\x20)?(?:said|says|wrote|writes|told|asked|replied|explained|born|married|lives|lived|works|worked|called|"
             r"moved|phoned|emailed)\b|^['’]s\x20(?:address|birthday|email|husband|wife|son|daughter|mother|father|passport|phone|salary)\b")
#: Common first names in many countries.
FIRST_NAMES = """
Aaron Abdullah Adam Agnieszka Ahmed Aisha Ali Alice Amir Amit Ana Andrea Andrew Andrzej Angela Anita Anna Anthony Antonio Arjun
Barbara Benjamin Brian Carlos Carmen Catherine Charles Christine Claire Daniel David Deepak Diego Dmitri Elena Elizabeth Emily Emma Eric
Fatima Fernando Francesca Francisco Giulia Giuseppe Grace Hans Hassan Helen Hiroshi Ibrahim Igor Ingrid Irina Ivan Jacob James Jan Javier Jean
Jennifer Jessica Joanna John Jorge José Joseph Juan Julia Karen Karl Katarzyna Kenji Kevin Khalid Krzysztof Lars Laura Leila Linda Lisa
Lucas Lucia Luis Magdalena Manuel Marco Maria María Marie Mark Martin Mary Matthew Mehmet Michael Miguel Ming Mohammed Mustafa Nadia
Natalia Nguyen Nicolas Nikolai Olga Oliver Omar Pablo Patricia Patrick Paul Pedro Peter Pierre Piotr Priya Rachel Rahul Rajesh Ravi Richard
Robert Rosa Ryan Sandra Sanjay Sara Sarah Sergei Sofia Sophie Stefan Stephen Sunita Susan Svetlana Tatiana Thomas Tomasz Vijay
Vladimir William Wei Yasmin Youssef Yuki Yusuf Zainab
""".split()
KEY_PREFIX = r"^(?:sk|pk|ghp|gho|glpat|xoxb|xoxp|AKIA|ASIA|AIza|eyJ)[A-Za-z0-9_-]"
SHAPES = {"person": r"^(?:[\p{L}.]{2,12}[\x20-]){1,2}\p{L}{3,14}$", "secret": r"[0-9].*[A-Za-z].*[0-9].*[A-Za-z].*[0-9]"}

LABELERS = ("shape", "gazetteer", "context")
EM_ROUNDS = 50
MIN_PROBABILITY = 0.5
_CONTEXT_CHARS = 24

#: Matches whose positions are added up at a time.
_CHUNK = 256


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(text: str, pattern: str, hint: str | None = None) -> str:
    """SQL for all matches in ``text``: an array of (start, end, found), in code points, end exclusive.

    The text is split at the matches; a match starts after all pieces and
    matches before it. Lengths are added up by chunks, so a text with very many
    matches takes time in proportion.
    """
    p = _literal(pattern)
    steps = (f"zip_with(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0),"
             " (gap, found) -> struct(length(gap) as gap, length(found) as size, found as found))")
    chunk = (f"aggregate(slice(steps, c * {_CHUNK} + 1, {_CHUNK}), struct(0 as at, cast(array() as array<struct<start:int,end:int,found:string>>) as spans),"
             " (acc, s) -> if(s.found is null, acc, struct(acc.at + s.gap + s.size as at,"
             " concat(acc.spans, array(struct(acc.at + s.gap as start, acc.at + s.gap + s.size as end, s.found as found))) as spans)))")
    chunks = f"transform(sequence(0, int((size(steps) - 1) / {_CHUNK})), c -> {chunk})"
    offsets = ("aggregate(chunks, struct(0 as at, cast(array() as array<int>) as starts),"
               " (acc, c) -> struct(acc.at + c.at as at, concat(acc.starts, array(acc.at)) as starts)).starts")
    placed = (f"flatten(zip_with(chunks, {offsets}, (c, o) ->"
              " transform(c.spans, s -> struct(s.start + o as start, s.end + o as end, s.found as found))))")
    # A one-element array binds a name to a value that is used more than once.
    found = f"transform(array({steps}), steps -> transform(array({chunks}), chunks -> {placed})[0])[0]"
    none = "cast(array() as array<struct<start:int,end:int,found:string>>)"
    return f"if({text} rlike {_literal(hint or pattern)}, {found}, {none})"


def _base_spans(text: str) -> str:
    """SQL for the spans that hold by their form: (start, place of the kind, end, kind)."""
    digits = "regexp_replace(s.found, '[^0-9]', '')"
    checks = {
        "email": "true",
        "ip": f"s.found rlike {_literal(rf'^(?:{_BYTE}[.]){{3}}{_BYTE}$')}",
        "card": f"length({digits}) between 14 and 19 and luhn_check({digits})",
        "phone": f"length({digits}) between 10 and 15",
    }
    kinds = [f"transform(filter({_matches(text, pattern, _HINTS[kind])}, s -> {checks[kind]}),"
             f" s -> struct(s.start as start, {i} as place, s.end as end, '{kind}' as kind))"
             for i, (kind, pattern) in enumerate(BASE_PATTERNS.items())]
    return f"array_sort(concat({', '.join(kinds)}))"


def _candidates(text: str) -> str:
    """SQL for the candidates with each labeler's vote: (start, place, end, kind, votes, length)."""
    kinds = []
    for i, (kind, pattern) in enumerate(CANDIDATE_PATTERNS.items(), len(BASE_PATTERNS)):
        before = f"substring({text}, greatest(1, s.start - {_CONTEXT_CHARS - 1}), least(s.start, {_CONTEXT_CHARS}))"
        listed, announced = f"s.found rlike {_literal(KEY_PREFIX)}", f"{before} rlike {_literal(CONTEXTS[kind])}"
        if kind == "person":
            listed = f"substring_index(translate(s.found, '-', ' '), ' ', 1) in ({', '.join(map(_literal, FIRST_NAMES))})"
            announced += f" or substring({text}, s.end + 1, {_CONTEXT_CHARS}) rlike {_literal(FOLLOWING)}"
        votes = f"array(double(s.found rlike {_literal(SHAPES[kind])}), double({listed}), double({announced}))"
        kinds.append(f"transform({_matches(text, pattern)}, s -> struct(s.start as start, {i} as place, s.end as end, '{kind}' as kind,"
                     f" {votes} as votes, least(4, int((s.end - s.start) / 8)) as size))")
    return f"concat({', '.join(kinds)})"


def labeler_reliability(counts: dict[tuple[int, ...], int], rounds: int = EM_ROUNDS) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is real, by its labelers' votes, from expectation-maximisation.

    ``counts`` has the number of candidates for each of the 2 ** n vote
    patterns. Votes are taken as independent given the truth. Starting values
    and pseudo-counts say that labelers are more often right than wrong.
    """
    n = len(LABELERS)
    real, hit, false = 0.1, [0.7] * n, [0.1] * n
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in product((0, 1), repeat=n):
            a, b = real, 1 - real
            for vote, h, f in zip(votes, hit, false):
                a *= h if vote else 1 - h
                b *= f if vote else 1 - f
            chance[votes] = a / (a + b)
        weight = sum(counts.values())
        yes = sum(counts[v] * chance[v] for v in counts)
        real = (yes + 1) / (weight + 10)
        hit = [(sum(counts[v] * chance[v] * v[i] for v in counts) + 7) / (yes + 10) for i in range(n)]
        false = [(sum(counts[v] * (1 - chance[v]) * v[i] for v in counts) + 1) / (weight - yes + 10) for i in range(n)]
    return chance


def fit_classifier(docs: DataFrame) -> dict[str, tuple[list[float], float]]:
    """Per kind of candidate, the weights and bias of a logistic span classifier.

    All candidates of all texts are counted by votes and length, at most 40
    groups for each kind. The labelers' reliabilities give each group its
    probability, and the classifier is trained on both outcomes by weight.
    """
    groups = (docs.select(F.explode(F.expr(_candidates("coalesce(text, '')"))).alias("c"))
              .groupBy("c.kind", "c.votes", "c.size").count().collect())
    models = {}
    for kind in CANDIDATE_PATTERNS:
        own = [row for row in groups if row["kind"] == kind]
        counts: dict[tuple[int, ...], int] = {}
        for row in own:
            votes = tuple(map(int, row["votes"]))
            counts[votes] = counts.get(votes, 0) + row["count"]
        chance = labeler_reliability(counts)
        # One pseudo-candidate for each vote pattern keeps the fit defined on any corpus.
        rows = [([*map(float, votes), 1.0], 1.0) for votes in chance]
        rows += [([*row["votes"], float(row["size"])], float(row["count"])) for row in own]
        weighed = [(x, label, n * (p if label else 1 - p)) for x, n in rows
                   for p in (chance[tuple(map(int, x[:len(LABELERS)]))],) for label in (0.0, 1.0)]
        table = docs.sparkSession.createDataFrame(weighed, "x array<double>, label double, weight double").coalesce(1)
        fitted = LogisticRegression(featuresCol="features", weightCol="weight", regParam=1e-3, maxIter=25).fit(
            table.select(array_to_vector("x").alias("features"), "label", "weight"))
        models[kind] = ([float(w) for w in fitted.coefficients], float(fitted.intercept))
    return models


def _judged(models: dict[str, tuple[list[float], float]], min_probability: float) -> str:
    cases = " ".join(
        f"when c.kind = '{kind}' then 1 / (1 + exp(-({bias!r}D + " +
        " + ".join(f"({w!r}D) * {x}" for w, x in zip(weights, [*(f"c.votes[{i}]" for i in range(len(LABELERS))), "c.size"])) +
        f"))) >= {min_probability!r}D" for kind, (weights, bias) in models.items())
    return f"case {cases} else false end"


def find_spans(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` with a column ``_found`` of the personal data in every whole text.

    ``_found.base`` and ``_found.spans`` are arrays of (start, place, end, kind)
    in code points, end exclusive, ordered by start and kind. Base spans are
    e-mail and IP addresses, card numbers with a valid check digit and phone
    numbers. The others are persons and secrets that the trained classifier
    accepts and no base span overlaps. A null text counts as empty. Columns of
    ``docs`` may have any other name; repeated rows are searched each.
    """
    models = fit_classifier(docs)
    text = "coalesce(text, '')"
    more = (f"transform(filter({_candidates(text)}, c -> {_judged(models, min_probability)}"
            " and not exists(base, b -> b.start < c.end and c.start < b.end)),"
            " c -> struct(c.start as start, c.place as place, c.end as end, c.kind as kind))")
    return docs.withColumn("_found", F.expr(
        f"transform(array({_base_spans(text)}), base -> struct(base as base, array_sort(concat(base, {more})) as spans))[0]"))


@own_columns("_found")
def redact(docs: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Of overlapping spans the first is named and all of their text is removed.
    Texts without personal data, and null, stay as they are.
    """
    pieces = ("aggregate(_found.spans, struct(0 as at, cast(array() as array<string>) as out), (acc, s) ->"
              " if(s.end <= acc.at, acc, struct(s.end as at, if(s.start < acc.at, acc.out,"
              " concat(acc.out, array(substring(text, acc.at + 1, s.start - acc.at), concat('<', s.kind, '>')))) as out)),"
              " acc -> concat(array_join(acc.out, ''), substring(text, acc.at + 1)))")
    return (find_spans(docs, min_probability)
            .withColumn("text", F.when(F.size("_found.spans") > 0, F.expr(pieces)).otherwise(F.col("text"))).select(docs.columns))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts by kind, a digest of the base spans, and all spans."""
    found = find_spans(read_table(spark, root, "documents"))
    counts = [F.expr(f"cast(size(filter(_found.base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("_found.base"), 256).alias("base_sha256"), _listed("_found.spans").alias("spans"))
