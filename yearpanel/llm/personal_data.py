"""Find personal data: strict patterns, and boosted trees that judge looser candidates.

Addresses, card and phone numbers in their usual form are found by strict
patterns and checks. Generators with high recall then propose further spans,
such as ``name (at) host (dot) org`` or a phone number without its plus sign.
Boosted trees score each proposal as each kind it could be, by its format and
the words before it, and a threshold per kind decides. Everything that touches
the corpus is a built-in function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.shared import keeping_columns

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds find the same matches as the plain forms
# and stay linear on long runs of one character.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
PATTERNS = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT = r"(?i:[ ]?[(\[{][ ]?at[ ]?[)\]}][ ]?| at )"
_DOT = r"(?i:[ ]?[(\[{][ ]?dot[ ]?[)\]}][ ]?| dot |\.)"
#: Written-out addresses, and runs of seven or more digits between marks.
LOOSE_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++" + _AT + r"[A-Za-z0-9-]++(?:" + _DOT + r"[A-Za-z0-9-]++)++"
LOOSE_NUMBER = r"(?<![\w@%.+/-])[+(]?[0-9](?:[ ().\[\]/-]*+[0-9]){6,}+(?![.,:]?[\w@%])"

#: Words that announce each kind, and words that announce other numbers.
ANNOUNCE = {
    "email": r"mail|contact|write|address|reach",
    "ip": r"\bip\b|host|server|address|login|client",
    "card": r"card|visa|credit|debit|payment|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|cell|fax|whatsapp|anruf|appel|llam",
}
OTHER = r"isbn|order|invoice|version|serial|page|date|article|ref|issue|total|price|no\.|nr\.|code|token|build"
CONTEXT = 24


def _luhn(digits: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn check."""

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(i % 2 == 0, twice).otherwise(digit)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        byte = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return found.rlike(rf"\A{byte}(?:\.{byte}){{3}}\z")
    if kind == "card":
        return _luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, found) of all matches, in code points; what stands between them gives their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("size"), m.alias("found")))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(F.size(found) > 0, _placed(F.filter(steps, lambda s: s["found"].isNotNull()))).otherwise(none)


def _placed(steps: Column, block: int = 128) -> Column:
    """Running sums of the steps, first over blocks of them and then within each."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, s: a + s["gap"] + s["size"])
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / block).cast("int")),
        lambda b: F.struct(total(F.slice(steps, b * block + 1, F.lit(block))).alias("gap"), F.lit(0).alias("size")),
    )
    starts = F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b)))

    def place(step: Column, i: Column) -> Column:
        of = F.floor(i / block).cast("int")
        start = F.get(starts, of) + total(F.slice(steps, of * block + 1, i % block)) + step["gap"]
        return F.struct(start.alias("start"), (start + step["size"]).alias("end"), step["found"].alias("found"))

    return F.transform(steps, place)


def _sure(text: Column, kind: str) -> Column:
    """Spans (kind, start, end) that the strict pattern of one kind finds."""
    needs = {"email": "@", "phone": "+"}.get(kind, "")
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["found"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(F.contains(text, F.lit(needs)), spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def _features(kind: str, found: Column, before: Column) -> list[Column]:
    """Format and context of a proposal, judged as one kind."""
    groups = F.transform(F.regexp_extract_all(found, F.lit("[0-9]+"), F.lit(0)), lambda g: F.length(g))
    count = lambda pattern: F.regexp_count(found, F.lit(pattern))
    features = [
        F.lit(KINDS.index(kind)),
        F.length(_digits(found)),
        F.size(groups),
        F.coalesce(F.array_max(groups), F.lit(0)),
        F.coalesce(F.array_min(groups), F.lit(0)),
        found.rlike(r"\A(?:[+(]|00)"),
        count(r"\."),
        count(r"[(\[{]"),
        _luhn(_digits(found)),
        _valid("ip", F.regexp_replace(found, r"[^0-9]+", ".")),
        found.rlike(r"(?:19|20)[0-9]{2}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}|[0-9]{1,2}[-./ ][0-9]{1,2}[-./ ](?:19|20)[0-9]{2}"),
        F.lower(before).rlike(ANNOUNCE[kind]),
        F.lower(before).rlike(OTHER),
    ]
    return [f.cast("double") for f in features]


@dataclass(frozen=True)
class Judge:
    """Boosted trees as one expression, and the score from which each kind is redacted."""

    trees: list[tuple]
    weights: list[float]
    thresholds: dict[str, float]

    def score(self, features: list[Column]) -> Column:
        """Sum over all trees; a proposal with a higher one is likelier personal data."""

        def walk(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, cut, left, right = node
            return F.when(features[feature] <= cut, walk(left)).otherwise(walk(right))

        return reduce(lambda a, b: a + b, [walk(t) * w for t, w in zip(self.trees, self.weights)])


#: Formats of made-up numbers: digits are drawn for A to I, in groups of 3, 3, 4, 4, 4, 4, 2, 2 and 1.
_GROUPS = r"\A(.{3})(.{3})(.{4})(.{4})(.{4})(.{4})(.{2})(.{2})(.).*\z"
EXAMPLES = {
    "phone": ["(A) B-C", "A-B-C", "A B C", "A.B.C", "00G A B C", "0H/A C", "0H A G H G", "(0H) A C"],
    "card": ["C.D.E.F", "C / D / E / F", "C  D  E  F", "C.D.E.F"],
    "ip": ["1A.1B.G.H", "G . H . 1G . I", "1G[.]H[.]G[.]I", "1H [.] G [.] 1G [.] H"],
    "email": ["name (at) mail (dot) org", "a.name[at]host.com", "joG {at} web {dot} net", "name at mailI dot com"],
    "": ["20G-0I-1I", "1I.0I.20G", "20G/1I/2I 1I", "978-I-G-ABG-I", "I.G.H.CA", "ABCD", "ABC", "A B", "CDEF", "ABI.G", "G.CDE",
         "I I I I I I I", "G H G H G H G H", "look at page.html", "meet at noon.Then", "open at shop.example", "sold at I.G"],
}
_WORDS = {**{k: v.replace("\\b", "").split("|") for k, v in ANNOUNCE.items()}, "": OTHER.replace("\\.", ".").split("|")}


def examples(spark: SparkSession, rows: int) -> DataFrame:
    """(found, before, kind): about ``rows`` made-up spans; kind is empty for other text.

    Half of them follow a word that announces their kind, the rest a plain one.
    """
    forms = [(k, f) for k, known in EXAMPLES.items() for f in known]
    draw = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    digits = F.concat(*[F.lpad(draw(s, 10**9).cast("string"), 9, "0") for s in (1, 2, 3)])
    made = spark.range(rows).withColumn("form", F.get(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(f).alias("text")) for k, f in forms]), draw(4, len(forms))))
    text = F.col("form.text")
    for i, letter in enumerate("ABCDEFGHI", 1):
        text = F.replace(text, F.lit(letter), F.regexp_replace(digits, _GROUPS, f"${i}"))
    words = F.create_map(*[x for k, w in _WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, w)))])
    said = F.element_at(words, F.col("form.kind"))
    word = F.when(draw(5, 2) == 0, F.get(said, F.pmod(F.xxhash64("id"), F.size(said)).cast("int"))).otherwise(F.lit("and the"))
    return made.select(text.alias("found"), F.concat(word, F.lit(" ")).alias("before"), F.col("form.kind").alias("kind"))


def fit_judge(spark: SparkSession, rows: int = 6_000, trees: int = 12, precision: float = 0.98) -> Judge:
    """Train on made-up spans, whose number does not depend on the corpus.

    A fifth is held back. A kind's threshold is the lowest score above which at
    least ``precision`` of the spans held back are of that kind.
    """
    made = examples(spark, rows)
    proposals = []
    for kind in KINDS:
        right = (F.col("kind") == kind) & (_luhn(_digits(F.col("found"))) if kind == "card" else F.lit(True))
        shape = F.col("found").rlike("[0-9]{1}.*") if kind != "email" else F.col("found").rlike(LOOSE_EMAIL)
        features = F.array(*_features(kind, F.col("found"), F.col("before")))
        proposals.append(made.where(shape).select(F.lit(kind).alias("as"), features.alias("f"), right.cast("double").alias("label")))
    table = reduce(DataFrame.unionByName, proposals).withColumn("held", F.pmod(F.xxhash64("f", "as"), F.lit(5)) == 0)
    # Local rows: the trees pass over them many times.
    table = spark.createDataFrame(table.collect(), table.schema).coalesce(1).withColumn("features", array_to_vector("f")).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=5).fit(table.where("not held"))
    judge = Judge(*_plain(model), thresholds={})

    scored = table.where("held").select("as", "label", judge.score([F.col("f")[i] for i in range(13)]).alias("score")).collect()
    table.unpersist()
    for kind in KINDS:
        rows_ = sorted(((r["score"], r["label"]) for r in scored if r["as"] == kind), reverse=True)
        right, lowest = 0.0, float("inf")
        for n, (score, label) in enumerate(rows_, 1):
            right += label
            if right >= precision * n and (n == len(rows_) or rows_[n][0] < score):
                lowest = score
        judge.thresholds[kind] = max(lowest, 0.0)
    return judge


def _plain(model: GBTClassificationModel) -> tuple[list[tuple], list[float]]:
    """The fitted trees as nested tuples: (value,) or (feature, cut, left, right)."""

    def node(n) -> tuple:
        if n.subtreeDepth() == 0:
            return (float(n.prediction()),)
        split = n.split()
        return (int(split.featureIndex()), float(split.threshold()), node(n.leftChild()), node(n.rightChild()))

    return [node(t._call_java("rootNode")) for t in model.trees], list(model.treeWeights)


def _proposed(text: Column, judge: Judge) -> Column:
    """Spans that no strict pattern has, each as the kind with the most to spare above its threshold."""

    def judged(pattern: str, kinds: tuple[str, ...]) -> Callable[[Column], Column]:
        def best(m: Column) -> Column:
            first = F.greatest(m["start"] - CONTEXT, F.lit(0))
            before = F.substring(text, first + 1, m["start"] - first)
            spare = [(judge.score(_features(k, m["found"], before)) - judge.thresholds[k], k) for k in kinds]
            choice = F.array_max(F.array(*[F.struct(s.alias("spare"), F.lit(k).alias("kind")) for s, k in spare]))
            return F.struct(F.when(choice["spare"] >= 0, choice["kind"]).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))

        return F.filter(F.transform(_matches(text, pattern), best), lambda s: s["kind"].isNotNull())

    return F.concat(judged(LOOSE_EMAIL, ("email",)), judged(LOOSE_NUMBER, ("ip", "card", "phone")))


def find_personal_data(docs: DataFrame, judge: Judge) -> DataFrame:
    """Adds ``base_spans`` and ``spans`` to each row of ``docs``.

    Both are lists of (kind, start, end) in code points, end exclusive, by kind
    as in ``KINDS`` and then by start. ``base_spans`` has what strict patterns
    find; ``spans`` adds the proposals that the trees accept and that touch
    none of those. A missing text has no spans. All other columns stay; those
    named as the new ones are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("base_spans", F.concat(*[_sure(text, k) for k in KINDS]))
    apart = lambda s: ~F.exists("base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = found.withColumn("spans", F.filter(_proposed(text, judge), apart))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(F.concat("base_spans", "spans"), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s.alias("span")))
    ordered = F.transform(F.array_sort(keyed), lambda s: s["span"])
    return found.withColumn("spans", F.when(F.size("spans") > 0, ordered).otherwise(F.col("base_spans")))


def redact(docs: DataFrame, judge: Judge) -> DataFrame:
    """``docs`` with each span of personal data in text replaced by its kind, as in ``<EMAIL>``.

    Spans that overlap become one. A missing text stays missing. All other
    columns keep their values, whatever their names. Each row is treated by
    itself, repeated ones alike; no rows give no rows.
    """
    return keeping_columns(docs, lambda d: _redacted(d, judge), "spans", "base_spans")


def _redacted(docs: DataFrame, judge: Judge) -> DataFrame:
    found = find_personal_data(docs.select("*", F.col("text").alias("_whole")), judge)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def join(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
        overlaps = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] > s["start"])
        return F.when(overlaps, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(s)))

    merged = F.aggregate(ordered, F.array().cast("array<struct<start:int,end:int,kind:string>>"), join)
    found = found.withColumn("_cuts", F.when(F.size("spans") > 0, merged))

    def piece(s: Column, i: Column) -> Column:
        at = F.coalesce(F.get("_cuts", i - 1)["end"], F.lit(0))
        return F.concat(F.substring("_whole", at + 1, s["start"] - at), F.lit("<"), F.upper(s["kind"]), F.lit(">"))

    rest = F.element_at("_cuts", -1)["end"]
    rebuilt = F.concat(F.array_join(F.transform("_cuts", piece), ""), F.substring("_whole", rest + 1, F.length("_whole")))
    text = F.when(F.col("_cuts").isNull(), F.col("_whole")).otherwise(rebuilt)
    return found.withColumn("text", text)
