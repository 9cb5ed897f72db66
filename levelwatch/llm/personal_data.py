"""Personal data in texts, with SQL functions only.

Regular expressions propose spans, checksums confirm them, and words nearby adjust how
sure the finding is. E-mail addresses, IP addresses, payment card and phone numbers that
pass their checks are always reported. Bank accounts (IBAN) and social security numbers
are reported where checksum, form and context together are convincing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.texts import text_of
from levelwatch.sources.tables import read_table

REPORT_AT = 0.6
NEARBY = 40  # characters before a match in which context words count
_BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    The patterns are possessive or of fixed length, and begin where a run of their characters begins (or
    where the match before ended), so long runs without a match take linear time.
    """

    name: str
    pattern: str
    quick: str  # a cheaper pattern that every text with a match has
    certainty: float
    context: str
    always: bool = False


_LOCAL = "A-Za-z0-9._%+-"
# Characters of an account number (IBAN) by country, spaces not counted.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL OM SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in _ACCOUNT_LENGTHS.items())
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write to", True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.7, r"\bip\b|address|host|server", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", 0.8, "card|visa|credit|karte|carte|tarjeta", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|call|tel|fax|mobile", True),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.9, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", 0.4, "social security|ssn"),
)
SPANS = "array<struct<kind: string, start: bigint, end: bigint, certainty: double>>"


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """True if an IBAN without spaces leaves remainder 1: its letters count as 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def take(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), take) == 1


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        # The length is tested first: only then is the checksum worth its time.
        "card": F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
        "iban": mod_97(F.replace(match, F.lit(" "), F.lit(""))),
        "ssn": ~match.rlike("^(?:000|666|9)|-00-|0000$"),
    }[kind]


def _ends(steps: Column) -> Column:
    """Running sums of an array of lengths, block by block so that long arrays stay cheap."""
    empty = F.array().cast("array<bigint>")

    def running(values: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("all"))
        add = lambda done, x: F.struct((done["at"] + x).alias("at"), F.concat(done["all"], F.array(done["at"] + x)).alias("all"))
        return F.aggregate(values, start, add, lambda done: done["all"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _BLOCK).cast("int")),
                         lambda k: running(F.slice(steps, k * _BLOCK + 1, F.lit(_BLOCK))))
    return F.flatten(F.transform(F.arrays_zip(blocks.alias("own"), F.concat(F.array(F.lit(0).cast("bigint")), running(
        F.transform(blocks, lambda b: F.element_at(b, -1)))).alias("before")).alias("z"),
        lambda z: F.transform(F.coalesce(z["own"], empty), lambda x: x + z["before"])))


def find_personal_data(documents: DataFrame, name: str = "personal_data", text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The documents with an array column ``name`` of spans: kind, start, end, certainty.

    Offsets count code points of the original text, the end is exclusive. Spans are
    ordered by kind as in ``kinds``, then by start. Matches of a kind do not overlap; one
    that fails its check is dropped, and what it covers is not searched again. A match
    gains certainty if a context word stands in the 40 characters before it, after the
    match before. Null and empty texts have no spans. A column of that name is replaced;
    other columns and repeated rows stay as they are.
    """
    # Helper columns begin with one underscore more than any column of the documents.
    mark = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in documents.columns))
    whole = f"{mark}text"
    found = documents.withColumn(whole, text_of(text))
    quick = {k.name: F.col(whole).contains(k.quick) if k.quick == "@" else F.col(whole).rlike(k.quick) for k in kinds}
    nothing = F.array().cast("array<string>")
    found = found.select("*", *(F.when(quick[k.name], F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(0))).otherwise(nothing).alias(f"{mark}{k.name}")
                                for k in kinds))
    # The text between the matches; with the matches' lengths it gives their places.
    found = found.select("*", *(F.when(F.size(f"{mark}{k.name}") > 0, F.split(whole, k.pattern, -1)).otherwise(nothing).alias(f"{mark}{k.name}_gaps") for k in kinds))

    def lengths(k: Kind) -> Column:
        pairs = F.zip_with(F.slice(f"{mark}{k.name}_gaps", F.lit(1), F.size(f"{mark}{k.name}")), f"{mark}{k.name}", lambda gap, m: F.length(gap) + F.length(m))
        return F.when(F.size(f"{mark}{k.name}") > 0, _ends(pairs)).otherwise(F.array().cast("array<bigint>")).alias(f"{mark}{k.name}_ends")

    found = found.select("*", *map(lengths, kinds))

    def spans(k: Kind) -> Column:
        def judged(z: Column) -> Column:
            near = F.lower(F.right(z["gap"], F.lit(NEARBY))).rlike(k.context)
            return F.struct(F.lit(k.name).alias("kind"), (z["end"] - F.length(z["match"])).alias("start"), z["end"].alias("end"),
                            F.when(near, F.least(F.lit(1.0), F.lit(k.certainty + 0.3))).otherwise(F.lit(k.certainty)).alias("certainty"))

        together = F.arrays_zip(F.col(f"{mark}{k.name}").alias("match"), F.slice(f"{mark}{k.name}_gaps", F.lit(1), F.size(f"{mark}{k.name}")).alias("gap"),
                                F.col(f"{mark}{k.name}_ends").alias("end"))
        confirmed = F.transform(F.filter(together, lambda z: _valid(k.name, z["match"])), judged)
        return confirmed if k.always else F.filter(confirmed, lambda s: s["certainty"] >= REPORT_AT)

    kept = [c for c in documents.columns if c != name]
    return found.select(*kept, F.concat(*(F.when(F.size(f"{mark}{k.name}") > 0, spans(k)).otherwise(F.array().cast(SPANS)) for k in kinds)).alias(name))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = [k.name for k in KINDS if k.always]
    spans = F.col("personal_data")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == kind), False)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(as_text(F.filter(spans, lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
                        as_text(spans).alias("spans"))
