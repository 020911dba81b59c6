"""Find personal data in texts: sure spans by their form, others by what several weak signs say.

E-mail addresses, IP addresses, card and international phone numbers are told by their form alone.
Other candidates (numbers in other forms, spelled-out addresses, people with a title) are doubtful.
Labelers vote on each candidate of either sort, or abstain: regular expressions on its form, gazetteers
of names and mail hosts, and words near it. Expectation maximisation estimates how reliable each
labeler is, and so how likely each doubtful candidate is personal, from how the labelers agree and how
they vote on the sure ones. A naive Bayes classifier learns from these likelihoods, with the candidate's
shape and neighbours as further signs, and decides about the doubtful ones.

Texts are read by DataFrame functions only. What is gathered for the model are counts of votes and
signs, of which there are few kinds (``MOST_PATTERNS``), however many texts there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.expressions import bound

#: Kinds of span in the order in which spans with the same start are listed.
SURE, DOUBTFUL = ("email", "ip", "card", "phone"), ("number", "handle", "person")
KINDS = SURE + DOUBTFUL

#: A doubtful candidate is reported from this likelihood on.
LEAST_LIKELY = 0.7

#: Weight of made-up votes in the estimates, as a share of the candidates.
MADE_UP = 0.02

# Possessive quantifiers keep long runs of letters or digits from being tried from every start. "\G" is
# the end of the match before: a new one may begin there, or else only where a run begins.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_IS_IP = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"

_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señor|Señora|Don|Doña|Monsieur|Madame"
_AT, _DOT = r"\x20?[(\[]at[)\]]\x20?", r"\x20?[(\[]dot[)\]]\x20?"
_CANDIDATE = (
    rf"(?<!{_LOCAL}){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
    rf"|(?<![\p{{L}}0-9])(?:[A-Za-z0-9._-]{{2,64}}+{_AT}{_LABEL}{{2,64}}+(?:{_DOT}[A-Za-z]{{2,16}}+){{1,4}}+"
    rf"|\+?\(?[0-9](?:[\x20().-]{{0,2}}+[0-9]){{8,}}+"
    rf"|(?:{_TITLES})\.?\x20\p{{Lu}}\p{{L}}++(?:\x20\p{{Lu}}\p{{L}}++)?)")

# Gazetteers: common given names, and hosts of private mail.
GIVEN_NAMES = ("James|Mary|John|Linda|Robert|Susan|Michael|Sarah|David|Karen|Thomas|Anna|Peter|Julia|Hans|Ursula|"
               "Klaus|Sabine|Jürgen|Monika|Pierre|Marie|Jean|Camille|Louis|Sophie|José|Carmen|Juan|Lucía|Carlos|Elena")
MAIL_HOSTS = "gmail|googlemail|outlook|hotmail|yahoo|icloud|proton|protonmail|gmx|web|orange|free"

# Words near a span that speak for or against personal data, in the four languages of the texts.
FOR = ("phone|tel|telephone|telefon|teléfono|téléphone|mobile|handy|fax|call|contact|kontakt|contacto|mail|e-mail|"
       "name|nombre|nom|account|konto|cuenta|compte|passport|ssn|born|geboren|nacido|né|née")
AGAINST = "isbn|issn|version|page|seite|página|order|total|figure|table|build|part|patent|doi|serial|model|price|\\$|€"
NEAR = 48

LABELERS = ("form", "pattern", "gazetteer", "near_for", "near_against")
SHAPES, EDGES = 6, 3
MOST_PATTERNS = 2 * 3 ** len(LABELERS) * SHAPES * EDGES


def running_sums(values: Column, block: int = 64) -> Column:
    """The sum of each value and those before it, in blocks, so that no long array is copied per value."""
    def scan(array: Column) -> Column:
        return F.aggregate(array, F.array().cast("array<int>"), lambda sums, x: F.array_append(
            sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x))

    def cut(array: Column) -> Column:
        last = F.floor((F.size(array) - 1) / block).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: scan(F.slice(array, i * block + 1, F.lit(block))))

    def joined(blocks: Column) -> Column:
        return bound(scan(F.transform(blocks, lambda sums: F.element_at(sums, -1))), lambda totals: F.flatten(
            F.transform(blocks, lambda sums, i: F.transform(
                sums, lambda x: x + F.when(i == 0, 0).otherwise(F.get(totals, i - 1))))))

    return bound(values, lambda array: F.when(F.size(array) == 0, F.array().cast("array<int>")).otherwise(
        bound(cut(array), joined)))


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value, before, after) of each match, leftmost first, in code points.

    ``before`` and ``after`` are the text up to the neighbouring matches, cut to ``NEAR``.
    """
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                    F.split(text, pattern, -1).alias("rest"))

    def spans(m: Column) -> Column:
        steps = F.transform(m["found"], lambda v, i: F.length(v) + F.length(F.get(m["rest"], i)))
        return bound(running_sums(steps), lambda ends: F.transform(m["found"], lambda v, i: F.struct(
            (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"),
            F.right(F.get(m["rest"], i), F.lit(NEAR)).alias("before"),
            F.left(F.get(m["rest"], i + 1), F.lit(NEAR)).alias("after"))))
    return bound(both, spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighted = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda a, b: a + b) % 10 == 0


def sure_spans(text: Column) -> Column:
    """(start, order, end) of the spans that are told by their form; ``order`` is the place in ``KINDS``."""
    def kept(kind: str, pattern: str, mark: Column, good: Callable[[Column], Column] | None) -> Column:
        found = matches(text, pattern)
        found = F.filter(found, lambda s: good(s["value"])) if good else found
        spans = F.transform(found, lambda s: _span(s, F.lit(KINDS.index(kind))))
        return F.when(mark, spans).otherwise(F.array().cast("array<struct<start: int, order: int, end: int>>"))

    return F.concat(
        kept("email", _EMAIL, text.contains("@"), None),
        kept("ip", _IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(_IS_IP)),
        kept("card", _CARD, text.rlike(_CARD), lambda v: passes_luhn(_digits(v))),
        kept("phone", _PHONE, text.contains("+"), lambda v: F.length(_digits(v)).between(9, 15)))


def _span(match: Column, order: Column) -> Column:
    return F.struct(match["start"].alias("start"), order.alias("order"), match["end"].alias("end"))


def _signs(match: Column) -> Column:
    """What is known of a candidate: its kind, whether its form alone is proof, votes, shape and edge."""
    value, digits = match["value"], _digits(match["value"])
    before, length = F.lower(match["before"]), F.length(digits)
    mail, handle, person = value.contains("@"), value.rlike(f"{_AT}.*{_DOT}"), value.rlike(r"^\p{Lu}\p{L}+\.?\x20\p{Lu}")
    sure = mail | value.rlike(_IS_IP) | (value.startswith("+") & length.between(9, 15)) | (
        ~value.rlike("[().]") & length.between(12, 19) & passes_luhn(digits))
    number = ~mail & ~handle & ~person
    first = F.regexp_extract(value, r"^([0-9]{13,19})\x20", 1)
    local = value.rlike(r"^\(?[2-9][0-9]{2}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}\z")

    def vote(yes: Column, no: Column | None = None) -> Column:
        voted = F.when(yes, 1)
        return (voted if no is None else voted.when(no, -1)).otherwise(0)

    votes = {
        "form": vote(sure | handle | local | ((first != "") & passes_luhn(first)), number),
        "pattern": vote(F.lit(False), value.rlike(r"^(?:19|20)[0-9]{2}[.-]|^([0-9])\1+\z|0123456|1234567|0{6}")),
        "gazetteer": vote(value.rlike(rf"\x20(?:{GIVEN_NAMES})(?![\p{{L}}])|(?:@|{_AT})(?:{MAIL_HOSTS})(?![A-Za-z0-9-])")
                          | match["before"].rlike(rf"(?<![\p{{L}}])(?:{GIVEN_NAMES})(?![\p{{L}}])[^.!?]*\z")),
        "near_for": vote(before.rlike(rf"(?<![\p{{L}}])(?:{FOR})(?![\p{{L}}])")),
        "near_against": vote(F.lit(False), before.rlike(rf"(?<![\p{{L}}])(?:{AGAINST})(?![\p{{L}}])")),
    }
    shape = F.when(mail | handle, 0).when(person, 1).when(value.contains("("), 2).when(length < 12, 3).when(length < 20, 4).otherwise(5)
    edge = F.when(match["after"].rlike(r"^[#%$*&]"), 1).when(match["after"].rlike(r"^[\x20,.;:!?)\n]|^\z"), 0).otherwise(2)
    kind = F.when(handle, "handle").when(person, "person").otherwise("number")
    order = F.element_at(F.create_map(*[F.lit(x) for k in DOUBTFUL for x in (k, KINDS.index(k))]), kind)
    return F.struct(_span(match, order).alias("span"), sure.alias("sure"), *(v.alias(k) for k, v in votes.items()),
                    shape.alias("shape"), edge.alias("edge"))


def candidates(text: Column) -> Column:
    """Sure and doubtful spans with their signs."""
    return F.transform(matches(text, _CANDIDATE), _signs)


@dataclass
class SpanModel:
    """Log odds that a candidate is personal: ``bias``, and of each value of each sign."""

    bias: float
    odds: dict[str, dict[int, float]]

    def likely(self, signs: Column, least: float = LEAST_LIKELY) -> Column:
        total = F.lit(self.bias)
        for name, odds in self.odds.items():
            total += F.coalesce(F.element_at(F.create_map(*[F.lit(x) for item in odds.items() for x in item]), signs[name]), F.lit(0.0))
        return total >= log(least / (1 - least))


Counted = list[tuple[dict[str, int], int]]


def estimate_reliabilities(patterns: Counted, rounds: int = 500) -> list[float]:
    """How likely each pattern of votes is personal, by expectation maximisation.

    Given what a candidate is, labelers are taken to vote independently. Sure candidates are personal
    throughout; for the others it begins with the majority of votes. Each labeler is worth a few made-up
    votes in its favour, which settles what has no evidence.
    """
    likely = [1.0 if signs["sure"] else 1 / (1 + exp(-2 * sum(signs[name] for name in LABELERS))) for signs, _ in patterns]
    for _ in range(rounds):
        bias, odds = _log_odds(patterns, likely, LABELERS)
        now = [1.0 if signs["sure"] else 1 / (1 + exp(-bias - sum(odds[name][signs[name]] for name in LABELERS)))
               for signs, _ in patterns]
        change, likely = max((abs(a - b) for a, b in zip(now, likely)), default=0), now
        if change < 1e-9:
            break
    return likely


def _log_odds(patterns: Counted, likely: Sequence[float], names: Sequence[str]) -> tuple[float, dict[str, dict[int, float]]]:
    """Of a doubtful candidate being personal, in general and by each value of each sign."""
    doubtful = [(n, p) for (signs, n), p in zip(patterns, likely) if not signs["sure"]]
    yes, no = (sum(n * share for n, share in side) + 1 for side in (doubtful, [(n, 1 - p) for n, p in doubtful]))
    odds: dict[str, dict[int, float]] = {}
    for name in names:
        values = (-1, 0, 1) if name in LABELERS else range(SHAPES if name == "shape" else EDGES)
        held = {v: [0.0, 0.0] for v in values}
        for (signs, n), p in zip(patterns, likely):
            held[signs[name]][0] += n * p
            held[signs[name]][1] += n * (1 - p)
        # Made-up candidates are in proportion to the real ones, so they settle only what has no evidence.
        extra = [MADE_UP * (1 + sum(h[i] for h in held.values())) for i in (0, 1)]
        favour = {v: (2 + v, 2 - v) if name in LABELERS else (1, 1) for v in values}
        share = {v: [(h[i] + extra[i] * favour[v][i]) for i in (0, 1)] for v, h in held.items()}
        whole = [sum(h[i] for h in share.values()) for i in (0, 1)]
        odds[name] = {v: log(h[0] / whole[0]) - log(h[1] / whole[1]) for v, h in share.items()}
    return log(yes / no), odds


def learn_spans(docs: DataFrame) -> SpanModel:
    """A classifier from the candidates of all texts, without labels.

    Only the counts of each combination of votes and signs reach the driver, at most ``MOST_PATTERNS``.
    """
    names = (*LABELERS, "shape", "edge")
    counted = ("sure", *names)
    rows = docs.select(F.explode(candidates(F.coalesce("text", F.lit("")))).alias("c")).groupBy(
        *(F.col(f"c.{name}").alias(name) for name in counted)).count().collect()
    patterns = [({name: r[name] for name in counted}, r["count"]) for r in rows]
    return SpanModel(*_log_odds(patterns, estimate_reliabilities(patterns), names))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Personal data in each document's whole text.

    ``docs`` has doc_id and text; other columns are ignored. Returns for each row doc_id and spans, an
    array of (kind, start, end) in code points, end exclusive, ordered by start and then kind as in
    ``KINDS``. Spans of one kind don't overlap. A null or empty text has no spans. Repeated rows are
    judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    doubtful = F.transform(F.filter(candidates(text), lambda c: ~c["sure"] & model.likely(c)), lambda c: c["span"])
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return docs.select("doc_id", F.transform(F.array_sort(F.concat(sure_spans(text), doubtful)), lambda s: F.struct(
        F.get(kinds, s["order"]).alias("kind"), s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end"))).alias("spans"))
