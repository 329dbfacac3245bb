"""Personal data in texts: candidate spans scored by gradient-boosted trees.

Strict patterns find spans of each kind, which may overlap other kinds, and a
span that fits the rule of its kind (part sizes of an address, checksum of a
card number, digits of a phone number) is always taken. Wider patterns propose
more spans in the text around those. Boosted trees, which know a span's format
and what stands around it, score these; a threshold for each kind, set on
documents that the trees have not seen, decides which are taken as well.

Everything on the data's path is a column expression, so texts are neither
shuffled nor joined. The trees learn from every match in every document; equal
examples are counted and go on as one that weighs as much. The wider patterns
run over the whole text there. A proposed span counts as right if it overlaps
one that fits its kind's rule, as wrong if it overlaps one of another kind or
can't be of its kind; about others nothing is known, so they teach nothing. As
the strict patterns know few ways of writing, addresses and numbers that fit are
also rewritten: in other usual forms as right, as dates, amounts and the like as wrong.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.tables import materialize

KINDS = ("email", "ip", "card", "phone")
#: Kind, pattern, and texts without one of which the pattern can't match. The first four are strict, the others wide.
#: Possessive repeats and the looks behind keep the matches as they are and long runs cheap.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = (
    (0, rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", ("@",)),
    (1, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", (".",)),
    (2, r"[0-9](?:[\x20-]?[0-9])++", ()),
    (3, r"\+[0-9][\x20().0-9-]+[0-9]", ("+",)),
    (0, rf"(?<![{LOCAL}])[{LOCAL}]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]++|\.[A-Za-z0-9-]++)++", ("@", "at")),
    (3, r"(?<![0-9().-])[(0-9][\x20().0-9-]{6,18}[0-9](?![0-9])", ()),
)
STRICT, WIDE = PATTERNS[:4], PATTERNS[4:]
#: Other forms of what fits: kind, whether right, and replacements made in turn, for phone numbers in their digits.
DIGITS = r"^.*([0-9]{3})([0-9]{3})([0-9]{4})$"
FORMS = (
    (0, True, (("@", " @ "),)),
    (0, True, ((r"\.(?=[^@]*$)", " [dot] "), ("@", " [at] "))),
    (0, True, ((r"\.(?=[^@]*$)", "(dot)"), ("@", "(at)"))),
    (0, False, (("[A-Za-z]+", "5"), ("@", " @ "))),
    (3, True, ((DIGITS, "($1) $2-$3"),)),
    (3, True, ((DIGITS, "$1-$2-$3"),)),
    (3, True, ((DIGITS, "$1.$2.$3"),)),
    (3, True, ((DIGITS, "$1 $2 $3"),)),
    (3, False, ((DIGITS, "$1$2$3"),)),
    (3, False, ((DIGITS, "$1.$2$3"),)),
    (3, False, ((r"^.*([0-9]{3})([0-9]{3})([0-9]{3})$", "7 $1 $2 $3"),)),
    (3, False, ((r"^.*([0-9]{3})([0-9]{3})([0-9]{3})$", "$1 $2 $3"),)),
    (3, False, ((r"^.*([0-9]{2})([0-9]{2})([0-9]{2})$", "20$1-$2-$3"),)),
    (3, False, ((r"^.*([0-9]{2})([0-9]{2})([0-9]{2})$", "$1.$2.20$3"),)),
    (3, False, ((r"^.*([0-9]{2})([0-9]{2})$", "19$1-20$2"),)),
)
PRECISION = 0.98
#: Characters in a block of text, in which overlaps are looked up.
BLOCK = 64
#: Marks put around matches; they don't occur in any pattern.
OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def starts_of(lengths: Column, block: int = 64) -> Column:
    """Where each of the pieces with these lengths starts; sums whole blocks first, so many pieces stay cheap."""

    def within(before: Column) -> Column:
        return F.transform(
            lengths,
            lambda _, i: before[F.floor(i / block).cast("int")] + total(F.slice(lengths, i - i % block + 1, i % block)),
        )

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / block).cast("int")), lambda b: total(F.slice(lengths, b * block + 1, F.lit(block))))
    return let(blocks, lambda s: let(F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))), within))


def pieces(text: Column, pattern: str) -> Column:
    """The text cut around all matches: they have the odd places, what lies between them the even ones."""
    return F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{OPEN}$0{CLOSE}")), f"[{OPEN}{CLOSE}]")


def around(parts: Column, i: Column) -> list[Column]:
    """A match and up to a dozen characters on either side."""
    sides = F.substring(parts[i - 1], -12, 12).alias("before"), F.substring(parts[i + 1], 1, 12).alias("after")
    return [parts[i].alias("text"), *sides]


def may_match(text: Column, needs: tuple[str, ...]) -> Column:
    """Whether the text has one of the texts that a pattern needs; true if it needs none."""
    return reduce(Column.__or__, [F.contains(text, F.lit(n)) for n in needs]) if needs else F.lit(True)


def matches(text: Column, pattern: str, needs: tuple[str, ...]) -> Column:
    """All matches with start, end and surroundings; null if there are none."""

    def located(parts: Column, lengths: Column, at: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)),
            lambda i: F.struct(at[i].alias("start"), (at[i] + lengths[i]).alias("end"), *around(parts, i)),
        )

    def found(parts: Column) -> Column:
        spans = let(F.transform(parts, lambda p: F.length(p)), lambda n: let(starts_of(n), lambda at: located(parts, n, at)))
        return F.when(F.size(parts) > 1, spans)

    spans = let(pieces(text, pattern), found)
    return F.when(may_match(text, needs), spans) if needs else spans


def passes_checksum(digits: Column) -> Column:
    """Luhn's rule."""

    def part(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return total(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), part)) % 10 == 0


def described(kind: int, strict: bool, span: Column) -> Column:
    """A match with its kind, whether it fits the rule, and its features."""
    digits = F.regexp_replace(span["text"], "[^0-9]", "")

    def described_by(digits: Column) -> Column:
        n = F.length(digits)
        large = F.exists(F.split(span["text"], r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) > 3) | (F.try_to_number(F.right(p, F.lit(3)), F.lit("999")) > 255))
        checked = F.when(n.between(13, 19), passes_checksum(digits)).otherwise(False)
        fits = {
            0: F.lit(True),
            1: ~large,
            2: n.between(16, 19) & checked,
            3: n.between(8, 15),
        }[kind] if strict else F.lit(False)
        features = [
            F.lit(kind),
            F.length(span["text"]),
            n,
            F.regexp_count(span["text"], F.lit("[A-Za-z]")),
            F.regexp_count(span["text"], F.lit(r"\.")),
            F.regexp_count(span["text"], F.lit(r"[\x20-]")),
            F.regexp_count(span["text"], F.lit(r"[()]")),
            F.regexp_count(span["text"], F.lit("[0-9]+")),
            F.coalesce(checked, F.lit(False)).cast("int"),
            (F.coalesce(large, F.lit(True)) if kind == 1 else F.lit(False)).cast("int"),
            span["before"].rlike(r"[\p{L}\p{N}]$").cast("int"),
            span["after"].rlike(r"^[\p{L}\p{N}]").cast("int"),
            span["before"].rlike(r"[=:#\"']\s*$").cast("int"),
        ]
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.coalesce(fits, F.lit(False)).alias("fits"),
            F.array(*[f.cast("double") for f in features]).alias("features"),
        )

    return let(digits, described_by)


def candidates(text: Column, patterns: tuple) -> Column:
    """The described matches of some patterns."""
    none = F.array().cast("array<struct<kind:int,start:int,end:int,fits:boolean,features:array<double>>>")
    lists = []
    for kind, pattern, needs in patterns:
        found = matches(text, pattern, needs)
        strict = (kind, pattern, needs) in STRICT
        lists.append(F.coalesce(F.transform(found, partial(described, kind, strict)), none))
    return F.flatten(F.array(*lists))


def clean(text: Column) -> Column:
    """Without null and the characters that mark matches; all others keep their places."""
    return F.translate(F.coalesce(text, F.lit("")), OPEN + CLOSE, OTHER + OTHER)


def blank(kind: int, match: Column) -> Column:
    """Marks as long as a match."""
    return F.repeat(F.lit(OTHER), F.length(match))


def never(span: Column) -> Column:
    return F.lit(False)


def blanked(text: Column, pattern: tuple) -> Column:
    """The text in blocks, with marks in place of what fits a strict pattern; null if nothing does."""
    blocks = partial(F.regexp_extract_all, regexp=F.lit(f"(?s).{{1,{BLOCK}}}"), idx=F.lit(0))
    return let(replaced(text, (pattern,), never, blank), lambda t: F.when(t != text, blocks(t)))


def overlaps(span: Column, blocks: Column) -> Column:
    """Whether a proposed span, which holds no marks itself, has some in the blocks of ``blanked``."""
    first, last = F.floor(span["start"] / BLOCK).cast("int"), F.floor((span["end"] - 1) / BLOCK).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    there = F.substr(near, span["start"] % BLOCK + 1, span["end"] - span["start"])
    return F.coalesce(F.contains(there, F.lit(OTHER)), F.lit(False))


def impossible(span: Column) -> Column:
    """Whether a proposed span can't be of its kind: a phone number with too few or many digits, or inside a word."""
    features = span["features"]
    return (span["kind"] == 3) & (~features[2].between(8, 15) | (features[10] + features[11] > 0))


def rewritten(text: Column) -> Column:
    """What fits a strict rule in other ``FORMS``, as (``kind``, ``features``, ``label``)."""

    def example(kind: int, right: bool, steps: tuple, span: Column) -> Column:
        form = span["text"] if kind == 0 else F.regexp_replace(span["text"], "[^0-9]", "")
        for pattern, new in steps:
            form = F.regexp_replace(form, pattern, new)
        span = F.struct(span["start"], span["end"], form.alias("text"), F.lit(" ").alias("before"), F.lit(" ").alias("after"))
        return let(described(kind, False, span), lambda s: F.struct(s["kind"], s["features"], F.lit(float(right)).alias("label")))

    def fits(kind: int, span: Column) -> Column:
        enough = kind == 0 or F.length(F.regexp_replace(span["text"], "[^0-9]", "")) >= 10  # digits for every form
        return described(kind, True, span)["fits"] & enough

    def examples(kind: int, spans: Column) -> Column:
        forms = [partial(example, *form) for form in FORMS if form[0] == kind]
        return let(F.filter(spans, partial(fits, kind)), lambda found: F.flatten(F.array(*[F.transform(found, f) for f in forms])))

    none = F.array().cast("array<struct<kind:int,features:array<double>,label:double>>")
    return F.concat(
        *[F.coalesce(let(matches(text, p, needs), partial(examples, kind)), none) for kind, p, needs in (STRICT[0], STRICT[3])]
    )


def tree_score(model: GBTClassificationModel) -> Callable[[Column], Column]:
    """The model's probability as an expression over an array of features."""

    def walk(node, features: Column) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        left, right = walk(node.leftChild(), features), walk(node.rightChild(), features)
        return F.when(features[split.featureIndex()] <= F.lit(float(split.threshold())), left).otherwise(right)

    def score(features: Column) -> Column:
        votes = [walk(t._call_java("rootNode"), features) * F.lit(float(w)) for t, w in zip(model.trees, model.treeWeights)]
        return 1 / (1 + F.exp(-2 * sum(votes[1:], votes[0])))

    return score


def labelled(text: Column) -> Column:
    """What the wide patterns propose and the other ``FORMS``, as (``kind``, ``features``, ``label``); unknown labels are null."""

    def known(strict: Column, s: Column) -> Column:
        right = overlaps(s, strict[s["kind"]])
        wrong = F.exists(strict, partial(overlaps, s)) | impossible(s)
        return F.struct(s["kind"].alias("kind"), s["features"].alias("features"), F.when(right, 1.0).when(wrong, 0.0).alias("label"))

    def judged(spans: Column) -> Column:
        strict = F.array(*[blanked(text, p) for p in STRICT])
        return F.when(F.size(spans) > 0, let(strict, lambda b: F.transform(spans, partial(known, b))))

    none = F.array().cast("array<struct<kind:int,features:array<double>,label:double>>")
    return F.concat(F.coalesce(let(candidates(text, WIDE), judged), none), rewritten(text))


def counted_examples(docs: DataFrame) -> DataFrame:
    """All examples in the texts of ``docs``, equal ones as one row with their number ``n``; a third of the documents is ``kept_back``."""
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3)) == 0
    found = docs.select(kept_back.alias("kept_back"), F.inline(let(clean(F.col("text")), labelled))).filter("label is not null")
    return found.groupBy("kept_back", "kind", "features", "label").agg(F.count(F.lit(1)).cast("double").alias("n"))


def train_spans(spark: SparkSession, docs: DataFrame, folder: str) -> Callable[[Column], Column]:
    """A condition on candidates that fit no rule: whether to take them. Never, if there is too little to learn from.

    ``docs`` has ``doc_id`` and ``text``. The counted examples are stored in ``folder``.
    """
    examples = materialize(spark, counted_examples(docs), folder)
    taught = examples.filter("not kept_back")
    if taught.select("label").distinct().count() < 2:
        return never
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1, checkpointInterval=-1, weightCol="n")
    score = tree_score(trees.fit(taught.select(array_to_vector("features").alias("features"), "label", "n")))
    step = F.floor(score(F.col("features")) * 50)
    counts = examples.filter("kept_back").groupBy("kind", step.alias("step")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect()
    least = []
    for kind in range(len(KINDS)):
        good = n = 0
        lowest = 2.0
        for row in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["step"]):
            good, n = good + row["right"], n + row["n"]
            if n >= 20 and good >= PRECISION * n:
                lowest = row["step"] / 50
        least.append(F.lit(max(0.5, lowest)))
    return lambda span: ~impossible(span) & (score(span["features"]) >= F.array(*least)[span["kind"]])


def personal_spans(text: Column, wanted: Callable[[Column], Column]) -> Column:
    """Spans of personal data in a text, by kind and start, as (``kind``, ``start``, ``end``, ``fits``).

    Positions count characters from 0, the end is exclusive. ``wanted`` decides
    on the spans that wide patterns propose outside those that fit a rule.
    Null and empty texts have none.
    """

    def proposed(rest: Column) -> Column:
        def taken(text: Column, one: tuple) -> Column:
            return F.filter(candidates(text, (one,)), wanted)

        phones = let(replaced(rest, WIDE[:1], wanted, blank), lambda left: taken(left, WIDE[1]))
        return F.concat(taken(rest, WIDE[0]), phones)

    def chosen(text: Column) -> Column:
        wide = let(replaced(text, STRICT, wanted, blank), proposed)
        both = F.concat(F.filter(candidates(text, STRICT), lambda s: s["fits"]), wide)
        return F.array_sort(F.transform(both, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "fits")])))

    return let(clean(text), chosen)


def redacted(text: Column, wanted: Callable[[Column], Column]) -> Column:
    """The text with its personal data replaced by the kind in brackets; null stays."""
    text = F.translate(text, OPEN + CLOSE, OTHER + OTHER)
    return replaced(text, PATTERNS, wanted, lambda kind, match: F.lit(f"[{KINDS[kind].upper()}]"))


def replaced(text: Column, patterns: tuple, wanted: Callable[[Column], Column], new: Callable[[int, Column], Column]) -> Column:
    """The text with ``new`` in place of what fits or is wanted, one pattern after the other."""

    def decided(kind: int, strict: bool, parts: Column, i: Column) -> Column:
        place = [F.lit(0).alias("start"), F.lit(0).alias("end")]
        return let(described(kind, strict, F.struct(*place, *around(parts, i))), lambda s: s["fits"] if strict else wanted(s))

    def joined(kind: int, strict: bool, parts: Column) -> Column:
        each = F.transform(parts, lambda p, i: F.when((i % 2 == 1) & decided(kind, strict, parts, i), new(kind, p)).otherwise(p))
        return F.array_join(each, "")

    out = text
    for kind, pattern, needs in patterns:
        strict = (kind, pattern, needs) in STRICT
        out = let(out, partial(_where_needed, needs, partial(joined, kind, strict), pattern))
    return out


def _where_needed(needs: tuple[str, ...], replace: Callable[[Column], Column], pattern: str, text: Column) -> Column:
    return F.when(may_match(text, needs), let(pieces(text, pattern), replace)).otherwise(text)
