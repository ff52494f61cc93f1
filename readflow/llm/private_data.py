"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict rules find the certain cases. Loose generators propose further spans, which may
overlap: masked e-mail addresses, cards and phone numbers next to other digits or written
in other ways, IPv6 addresses and any long run of digits. Gradient-boosted trees then score each
proposal from its format and context. For numbers they learn from the proposals that a strict
rule can judge. No strict rule can judge masked e-mail and IPv6 addresses, so trees of their own
learn these from generated examples, whatever the corpus holds. The score needed for a redaction
is set on examples kept out of training.

All of this is column expressions: the trees are turned into one as well, so a span is
scored where its text is, without a shuffle. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.llm.sampling import bounded_sample
from readflow.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: What the strict rules look for. Possessive quantifiers and the conditions on what stands
#: before a match keep the search linear in the text's length.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What the generators propose, by the kind it would be.
LOOSE = (
    ("email", r"(?i)[a-z0-9._%+-](?<![a-z0-9._%+-].)[a-z0-9._%+-]*+ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| \. | ?[\[(]dot[\])] ?)[a-z0-9-]++)++"),
    ("ip", r"(?i)[0-9a-f](?<![0-9a-z].)(?<![0-9a-f:]:.)[0-9a-f]{0,3}+(?:(?::[0-9a-f]{1,4}+){7}+"
           r"|(?::[0-9a-f]{1,4}+){0,6}+::(?:[0-9a-f]{1,4}+(?::[0-9a-f]{1,4}+){0,5}+)?+)(?!:?[0-9a-z])"),
    ("card", r"[0-9](?<![0-9].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![0-9])"),
    ("phone", r"(?<![0-9])(?:\+|00)?(?:[0-9]{1,3}[ .-])?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
    ("card", r"[0-9](?<![0-9].)[0-9]{13,18}(?![0-9])"),
    ("phone", r"[0-9](?<![0-9].)[0-9]{6,12}(?![0-9])"),
)
#: What a text must have for a pattern to match: cheap to test, and most texts have none of it.
HINTS = {"email": "@", "masked": r"[\[(][aA][tT][\])]", "digits": "[0-9]"}
CUES = r"(?i)(mail|phone|tel|call|fax|mobile|card|visa|credit|pay|ip|host|server|contact|reach)[^a-z]*$"
CONTEXT = 24
MATCHES = "array<struct<start:int,kind:int,end:int,value:string,before:string,after:string>>"
SPAN = "array<struct<start:int,kind:int,end:int>>"
FEATURES = ("kind", "length", "digits", "letters", "separators", "joined_before", "joined_after", "cue", "typical")
#: What masked e-mail addresses (a name at the end) and IPv6 addresses (a group of three digits or more) mostly have.
TYPICAL = {"email": "[A-Za-z]{2}$", "ip": "[0-9A-Fa-f]{3}"}
#: About as many proposals train the trees; the precision that a redaction's score must have had.
FIT_ROWS, PRECISION = 20_000, 0.95
#: Generated examples of masked e-mail and IPv6 addresses, and of text that looks like them.
GENERATED = 4_000


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Array of (start, kind, end, value, before, after) of a pattern's matches, leftmost first."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    step = F.arrays_zip(gaps.alias("gap"), values.alias("value"), F.slice(gaps, 2, F.size(gaps)).alias("next"))
    begin = lambda done, x: done["at"] + F.length(x["gap"])
    located = F.aggregate(
        F.filter(step, lambda x: x["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found")),
        lambda done, x: F.struct(
            (begin(done, x) + F.length(x["value"])).alias("at"),
            F.concat(done["found"], F.array(F.struct(
                begin(done, x).alias("start"), F.lit(kind).alias("kind"), (begin(done, x) + F.length(x["value"])).alias("end"),
                x["value"].alias("value"), F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
                F.left(x["next"], F.lit(1)).alias("after")))).alias("found")),
        lambda done: done["found"])
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(MATCHES))


def _hinted(text: Column, hint: str, patterns: list[tuple[str, str]]) -> Column:
    """The matches of several (kind, pattern) in texts that have what the patterns need."""
    found = F.concat(*[_matches(text, pattern, KINDS.index(kind)) for kind, pattern in patterns])
    return F.when(text.rlike(HINTS[hint]), found).otherwise(F.array().cast(MATCHES))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: Column, value: Column) -> Column:
    """Whether a value keeps the rule of its kind: octets to 255 or groups to 8, card length and checksum, phone length."""
    octet = lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int"), F.lit(256)) <= 255
    digits = _digits(value)
    groups = F.size(F.filter(F.split(value, ":"), lambda g: g != "")) <= F.when(F.contains(value, F.lit("::")), 7).otherwise(8)
    return (F.when(kind == KINDS.index("ip"), F.when(F.contains(value, F.lit(":")), groups).otherwise(F.forall(F.split(value, r"\."), octet)))
            .when(kind == KINDS.index("card"), F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == KINDS.index("phone"), F.length(digits).between(10, 15))
            .otherwise(True))


def strict_spans(text: Column) -> Column:
    """Array of (start, kind, end) of all certain cases, ordered; empty for NULL."""
    text = F.coalesce(text, F.lit(""))
    found = F.concat(_hinted(text, "email", [("email", STRICT["email"])]),
                     _hinted(text, "digits", [(k, p) for k, p in STRICT.items() if k != "email"]))
    valid = F.filter(found, lambda x: _valid(x["kind"], x["value"]))
    return F.array_sort(F.transform(valid, lambda x: F.struct(x["start"], x["kind"], x["end"]))).cast(SPAN)


def proposals(text: Column) -> Column:
    """Array of (start, kind, end, valid, features) of what the generators propose."""
    text = F.coalesce(text, F.lit(""))
    count = lambda x, other: F.length(F.regexp_replace(x["value"], other, "")).cast("double")
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    found = F.concat(_hinted(text, "masked", [x for x in LOOSE if x[0] == "email"]),
                     _hinted(text, "digits", [x for x in LOOSE if x[0] != "email"]))
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
        _valid(x["kind"], x["value"]).alias("valid"),
        F.array(x["kind"].cast("double"), F.length(x["value"]).cast("double"), count(x, "[^0-9]"), count(x, "[^A-Za-z]"),
                count(x, "[A-Za-z0-9]"), flag(x["before"].rlike("[A-Za-z0-9]$")), flag(x["after"].rlike("^[A-Za-z0-9]")),
                flag(x["before"].rlike(CUES)),
                flag(reduce(lambda a, b: a | b, [(x["kind"] == KINDS.index(k)) & x["value"].rlike(p) for k, p in TYPICAL.items()]))
                ).alias("features")))


@dataclass
class SpanSelector:
    """Boosted trees as nested (feature, threshold, left, right) tuples, and the score needed per kind."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    needed: dict[int, float] = field(default_factory=dict)

    def score(self, features: Column) -> Column:
        def branch(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, branch(left)).otherwise(branch(right))

        margin = reduce(lambda a, b: a + b, [branch(tree) * weight for weight, tree in self.trees], F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, x: Column) -> Column:
        enough = reduce(lambda rest, k: F.when(x["kind"] == k, F.lit(self.needed[k])).otherwise(rest), self.needed, F.lit(2.0))
        return x["valid"] & (enough <= 1) & (self.score(x["features"]) >= enough)


def _tree(node) -> object:
    if not node.getClass().getSimpleName().startswith("Internal"):
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _examples_of_addresses(spark: SparkSession) -> DataFrame:
    """Generated (text, kind, label): masked e-mail and IPv6 addresses, and text that is written like them.

    The latter are prices and versions after a bracketed "at", device names of eight pairs, steps of a slice and scopes in code.
    """
    draw = lambda name, n: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n)).cast("int")
    pick = lambda name, *options: F.element_at(F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options]), draw(name, len(options)) + 1)
    hexed = lambda name: F.sha2(F.concat(F.col("id").cast("string"), F.lit(name)), 256)
    word = lambda name, least, most: F.substring(F.translate(hexed(name), "0123456789", "ghilmnorst"), F.lit(1), draw(name, most - least + 1) + least)
    number = lambda name, most: draw(name, most).cast("string")
    at = pick("at", "[at]", " [at] ", "(at)", " (at) ", " (AT) ")
    dot = pick("dot", ".", " . ", "[dot]", " [dot] ", " (dot) ")
    name = pick("name", word("a", 1, 12), F.concat(word("a", 1, 9), F.lit("."), word("b", 2, 12)), F.concat(word("a", 2, 9), number("c", 2000)))
    host = pick("host", word("d", 2, 14), F.concat(word("d", 2, 9), dot, word("e", 2, 12)), F.concat(word("d", 2, 9), number("f", 100)))
    amount = F.concat(number("g", 500), F.lit("."), number("h", 100), pick("i", "", F.concat(F.lit("."), number("j", 20))))
    group = lambda i: F.regexp_replace(F.substring(hexed("k"), 4 * i + 1, 4), F.when(draw("short", 2) == 1, "^0+(?=.)").otherwise("^$"), "")
    first = pick("first", "2001", "2a02", "fe80", "fd12", "2600")
    groups = F.array(first, *[F.when(draw(f"zero{i}", 3) == 0, "0").otherwise(group(i)) for i in range(7)])
    cut = F.concat(F.array_join(F.slice(groups, F.lit(1), draw("head", 4) + 1), ":"), F.lit("::"), F.array_join(F.slice(groups, F.lit(6), draw("tail", 4)), ":"))
    pairs = F.array_join(F.array(*[F.substring(hexed("l"), 2 * i + 1, 2) for i in range(8)]), ":")
    scope = F.translate(F.concat(F.substring(hexed("m"), F.lit(1), draw("m", 4) + 1), F.lit("::"), F.substring(hexed("n"), F.lit(1), draw("n", 4) + 1)), "0123456789", "abcdefabcd")
    sort = F.col("id") % 4
    value = (F.when(sort == 0, F.concat(name, at, host, dot, word("o", 2, 6))).when(sort == 1, F.concat(name, at, amount))
             .when(sort == 2, pick("form", F.array_join(groups, ":"), cut))
             .otherwise(pick("other", pairs, F.concat(number("p", 100), F.lit("::"), number("q", 100)), scope)))
    around = pick("before", "mail ", "host: ", "contact ", "the ", "and (", "")
    return spark.range(GENERATED).select(
        F.concat(around, value, pick("after", "", " and", ")", ", ")).alias("text"),
        F.when(sort < 2, KINDS.index("email")).otherwise(KINDS.index("ip")).alias("kind"), (1 - sort % 2).cast("double").alias("label"))


def _fit_trees(examples: DataFrame) -> SpanSelector:
    """Trees from examples (label, kind, draw, features).

    Three quarters of the examples train; the others set, for each kind, the least score at which
    ``PRECISION`` of them were right. A kind without such a score gets no spans beyond the strict ones.
    """
    if examples.where("draw < 0.75").select("label").distinct().count() < 2:
        return SpanSelector()
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(examples.where("draw < 0.75"))
    scored = model.transform(examples.where("draw >= 0.75")).select(
        "kind", "label", F.floor(vector_to_array("probability")[1] * 50).alias("bin"))
    bins = scored.groupBy("kind", "bin").agg(F.count("*").alias("n"), F.sum("label").alias("right")).collect()
    needed = {}
    for kind in {b["kind"] for b in bins}:
        n = right = 0
        for b in sorted((b for b in bins if b["kind"] == kind), key=lambda b: -b["bin"]):
            n, right = n + b["n"], right + b["right"]
            if right >= PRECISION * n:
                needed[kind] = b["bin"] / 50
    trees = [(float(w), _tree(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees)]
    return SpanSelector(trees, needed)


def fit_selectors(documents: DataFrame, fit_rows: int = FIT_ROWS) -> list[SpanSelector]:
    """Trees that tell which proposals are personal data: one set for addresses, one for numbers.

    Addresses are taught by generated examples. Numbers are taught by the corpus: a proposal that
    touches a certain case is an example of personal data, one that breaks the rule of its kind an
    example of other text. A corpus without both sorts gets no numbers beyond the strict ones.
    """
    text, numbers = F.col("text"), [KINDS.index("card"), KINDS.index("phone")]
    vector = array_to_vector("values").alias("features")
    addresses = materialize(_examples_of_addresses(documents.sparkSession).select("kind", "label", F.explode(proposals(text)).alias("x")).where(
        "x.kind = kind and x.valid").select("label", "kind", F.rand(7).alias("draw"), F.col("x.features").alias("values")).select(
        "label", "kind", "draw", vector).coalesce(1))
    found = documents.where(text.rlike(HINTS["digits"])).select(
        strict_spans(text).alias("certain"), F.explode(proposals(text)).alias("x")).where(F.col("x.kind").isin(numbers))
    touches = F.exists("certain", lambda s: (s["start"] < F.col("x.end")) & (F.col("x.start") < s["end"]))
    examples = materialize(found.where(touches | ~F.col("x.valid")).select(
        touches.cast("double").alias("label"), F.col("x.features").alias("values"), F.col("x.kind").alias("kind"),
        F.rand(7).alias("draw")))
    chosen = materialize(bounded_sample(examples, "draw", fit_rows).select("label", "kind", "draw", vector).repartition(4))
    return [_fit_trees(addresses), _fit_trees(chosen)]


def all_spans(text: Column, certain: Column, selectors: list[SpanSelector]) -> Column:
    """The certain spans and the proposals that a selector takes and that touch none of them, ordered."""
    selected = lambda x: reduce(lambda a, b: a | b, [s.selects(x) for s in selectors])
    free = lambda x: ~F.exists(certain, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    added = F.filter(proposals(text), lambda x: selected(x) & free(x))
    return F.array_sort(F.array_distinct(F.concat(certain, F.transform(
        added, lambda x: F.struct(x["start"], x["kind"], x["end"])).cast(SPAN))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one each, cut short."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
            s["end"].alias("at"), F.concat(a["parts"], F.array(
                F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))),
                F.element_at(names, s["kind"] + 1))).alias("parts"))))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars``, if there, brought up to date."""
    selectors = fit_selectors(documents)
    certain = documents.withColumn("text", F.struct("text", strict_spans(F.col("text")).alias("certain")))
    text = F.col("text.text")
    clean = certain.withColumn("text", redacted(text, all_spans(text, F.col("text.certain"), selectors)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else clean


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_private_data(documents: DataFrame) -> DataFrame:
    """Per document: counts of certain cases by kind, the SHA-256 of their list, and the list of all spans.

    A list has kind:start:end of each span, by start and then kind, joined by commas. NULL and
    empty texts have no spans.
    """
    selectors = fit_selectors(documents)
    found = documents.select("doc_id", "text", strict_spans(F.col("text")).alias("certain"))
    count = lambda k: F.size(F.filter("certain", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(KINDS)],
        F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"),
        _listed(all_spans(F.col("text"), F.col("certain"), selectors)).alias("spans"))
