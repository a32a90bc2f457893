"""Replacing personal data by pseudonyms of the same format.

Numbers and dates that pass their checks are permuted by a keyed Feistel network
within the set of values of their format: a card number becomes another number with
a right check digit, a date another date, an address another address. The
permutation depends on the key only, so equal values stay equal across documents
and different ones stay different. Mail names and credentials are permuted over
letters and digits in the same way.

Card numbers are settled first, by their check digit, since only it tells where a
card number ends when other numbers stand beside it. All else is looked for in
what lies between them.

All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import let

ROUNDS = 8
KEY = "_pseudonym_key"
DIGITS, LETTERS_DIGITS = "0123456789", "0123456789abcdefghijklmnopqrstuvwxyz"
UPPER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ANY_CASE = UPPER_DIGITS + "abcdefghijklmnopqrstuvwxyz"

MAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}][\p{L}\p{M}\p{N}_.%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
#: IPv6 addresses in full, or with one gap.
LONG_ADDRESS = (
    r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}:){1,6}:(?:[0-9A-Fa-f]{1,4}:){0,5}[0-9A-Fa-f]{1,4})(?![\w:])"
)
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?:(?=[Tt]\d{2})|(?![\w/-]|\.\d))"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])"
#: Card numbers as they are usually written, also beside other numbers; two patterns, as both can fit at one place.
CARD_START, CARD_END = r"(?<!\w)(?<!(?<!\d)-)", r"(?!\w|-\D)"
USUAL_CARD = r"\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}"
LONG_CARD = r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{3}"
NO_CARD = rf"(?<![\w-])(?!0)(?:{USUAL_CARD})(?![\w-])"
#: Pairs of digits, after a country or trunk code or alone; a longer row of pairs without a code is a list of numbers.
PAIRS = (
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,2}|0\d)(?<by>[ .-])\d{2}(?:\k<by>\d{2}){2,3}(?![\w-])"
    r"|(?<![\w+])(?<!\d[ .-])[1-9]\d(?<sep>[ .-])\d{2}(?:\k<sep>\d{2}){2,3}(?![\w-]|[ .-]\d{2}(?!\d))"
)
GROUPS = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-])"
#: Any other groups after a country code, or groups of two and three after a trunk code.
CODED = r"(?<![\w+])\+\d{8,15}(?!\w)|(?<![\w+])\+\d(?:[ .()-]{0,3}\d){7,14}(?!\w)|(?<![\w+])0\d{1,3}(?:[ .-]\d{2,3}){2,4}(?![\w-])"
PHONE = f"{PAIRS}|{GROUPS}|{CODED}"
ACCESS_KEY = r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)"
#: A credential after its name: long, or with a digit in it, so that prose after a colon stays.
SECRET = (
    r"(?<!\w)(?:(?i:password|passwd|secret|token|api_key)(?: = |=|: )[\"']?(?:[A-Za-z0-9]{12,128}|(?=[^\s\"',;<>]{0,127}[0-9])[^\s\"',;<>]{6,128})"
    r"|(?i:bearer) [A-Za-z0-9._~+/-]{16,1024}=*)"
)
NUMBERS = "|".join([ADDRESS, DATE, SOCIAL, NO_CARD, PHONE])
ANY_KIND = f"(?=[0-9+(])(?:{NUMBERS})|(?=[aAbBpPsStT])(?:{ACCESS_KEY}|{SECRET})|(?=[0-9A-Fa-f]{{1,4}}:){LONG_ADDRESS}|{MAIL}"


def keyed(key: str | Column, *parts: Column) -> Column:
    """A 60-bit number that only the holder of the key can predict."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: Column, left: int, right: int, key: str, kind: str) -> Column:
    """Another number below ``left * right``; a permutation of them, for any two sizes up to 2^31."""
    halves = F.struct((F.floor(value / right)).cast("long").alias("l"), F.pmod(value, F.lit(right)).cast("long").alias("r"))

    def turn(a: Column, i: Column) -> Column:
        on_left = F.struct(
            F.pmod(a["l"] + F.pmod(keyed(key, F.lit(kind), i, a["r"]), F.lit(left)), F.lit(left)).alias("l"), a["r"].alias("r")
        )
        on_right = F.struct(
            a["l"].alias("l"), F.pmod(a["r"] + F.pmod(keyed(key, F.lit(kind), i, a["l"]), F.lit(right)), F.lit(right)).alias("r")
        )
        return F.when(i % 2 == 0, on_left).otherwise(on_right)

    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(rounds, halves, turn, lambda a: a["l"] * right + a["r"])


def permute_text(value: Column, alphabet: str, key: str, kind: str) -> Column:
    """Another text of the same length over an alphabet; equal-length texts are permuted among each other."""
    size = len(alphabet)

    def moved(half: Column, other: Column, i: Column) -> Column:
        """Each letter of a half moved on by a keyed number that depends on its place and the other half."""
        letter = lambda c, at: F.substr(
            F.lit(alphabet),
            (F.pmod(F.instr(F.lit(alphabet), c) - 1 + F.pmod(keyed(key, F.lit(kind), i, other, at), F.lit(size)), F.lit(size)) + 1).cast("int"),
            F.lit(1),
        )
        return F.array_join(F.transform(letters_of(half), letter), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.left(value, middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
    turn = lambda h, i: F.when(
        i % 2 == 0, F.struct(moved(h["a"], h["b"], i).alias("a"), h["b"].alias("b"))
    ).otherwise(F.struct(h["a"].alias("a"), moved(h["b"], h["a"], i).alias("b")))
    return F.aggregate(rounds, halves, turn, lambda h: F.concat(h["a"], h["b"]))


def letters_of(text: Column) -> Column:
    """The characters of a text."""
    return F.array_remove(F.split(text, ""), "")


def refill(form: Column, letters: Column) -> Column:
    """``form`` with its letters and digits replaced in order by ``letters``; all else stays in place."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    put = lambda a, c: F.when(
        c.rlike("[A-Za-z0-9]"), F.struct(F.concat(a["out"], F.substr(letters, a["at"], F.lit(1))).alias("out"), (a["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["at"].alias("at")))
    return F.aggregate(letters_of(form), start, put, lambda a: a["out"])


def whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def mail(found: Column, key: str) -> Column:
    """The name is permuted over letters and digits; the domain stays."""
    name = F.substring_index(found, "@", 1)
    # Letters beyond ASCII are read as ASCII ones first, chosen by their code.
    ascii_only = F.array_join(F.transform(letters_of(name), lambda c: F.when(c.rlike(r"[^\x00-\x7F]"), F.substr(
        F.lit(LETTERS_DIGITS), (F.pmod(F.ascii(c), F.lit(26)) + 11).cast("int"), F.lit(1)
    )).otherwise(c)), "")
    plain = lambda n: F.lower(F.regexp_replace(n, "[^A-Za-z0-9]", ""))
    new = let(ascii_only, lambda n: refill(n, permute_text(plain(n), LETTERS_DIGITS, key, "mail")))
    return F.concat(new, F.lit("@"), F.substring_index(found, "@", -1))


def address(found: Column, key: str) -> Column:
    """An IPv4 address whose four numbers are below 256."""
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    new = let(permute(value, 1 << 16, 1 << 16, key, "address"), lambda v: F.array_join(
        F.array(*[F.pmod(F.floor(v / (1 << s)), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]), "."
    ))
    return F.when(F.forall(parts, lambda x: x < 256), new)


def long_address(found: Column, key: str) -> Column:
    """An IPv6 address with as many digits in each of its groups."""
    digits = permute_text(F.lower(F.replace(found, F.lit(":"), F.lit(""))), "0123456789abcdef", key, "long address")
    return refill(found, digits)


def date(found: Column, key: str) -> Column:
    """A real date of 1904 to 2099; it stays within its span of 28 years, which has 21 * 487 days."""
    first, span = F.lit("1904-01-01").cast("date"), 21 * 487

    def read(form: str) -> Column:
        days = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), first).cast("long")
        moved = let(days, lambda d: d - F.pmod(d, F.lit(span)) + permute(F.pmod(d, F.lit(span)), 21, 487, key, "date"))
        return F.when((days >= 0) & (days < 7 * span), F.date_format(F.date_add(first, moved.cast("int")), form))

    by_dash = F.when(found.contains("-"), read("yyyy-MM-dd"))
    by_slash = F.when(found.contains("/"), F.coalesce(read("dd/MM/yyyy"), read("MM/dd/yyyy")))
    return F.coalesce(by_dash, by_slash, F.when(found.contains("."), read("dd.MM.yyyy")))


def social(found: Column, key: str) -> Column:
    """A US social security number: area 001 to 899 but 666, group and serial not zero."""
    area, group, serial = (F.split_part(found, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    value = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def written(v: Column) -> Column:
        place = F.floor(v / (99 * 9999)) + 1
        return F.format_string("%03d-%02d-%04d", place + (place >= 666).cast("long"), F.pmod(F.floor(v / 9999), F.lit(99)) + 1, F.pmod(v, F.lit(9999)) + 1)

    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let(permute(value, 898 * 99, 9999, key, "social"), written),
    )


def is_card(found: Column) -> Column:
    """True if the check digit is right."""
    return F.call_function("luhn_check", F.regexp_replace(found, "[ -]", ""))


def one_of(cards: Column) -> Column:
    """A pattern for card numbers as they are written in ``cards``."""
    return F.concat(F.lit(f"{CARD_START}(?:"), F.array_join(cards, "|"), F.lit(f"){CARD_END}"))


def cards_in(text: Column) -> Column:
    """The card numbers of a text, those in usual groups first; other groups count only apart from these and from phone numbers in pairs."""
    ahead = lambda form: F.regexp_extract_all(text, F.lit(f"{CARD_START}(?=({form}){CARD_END})"), F.lit(1))
    usual = F.filter(F.concat(ahead(USUAL_CARD), ahead(LONG_CARD)), is_card)

    def with_others(cards: Column) -> Column:
        rest = F.when(F.size(cards) == 0, text).otherwise(F.regexp_replace(text, one_of(cards), F.lit(",")))
        rest = F.regexp_replace(rest, PAIRS, ",")
        return F.array_distinct(F.concat(cards, F.filter(F.regexp_extract_all(rest, F.lit(CARD), F.lit(0)), is_card)))

    none = F.array().cast("array<string>")
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), let(usual, with_others)).otherwise(none)


def card(found: Column, key: str) -> Column:
    """A payment card number with a right check digit; the new one has a right one as well."""
    digits = F.regexp_replace(found, "[ -]", "")
    payload = permute_text(F.left(digits, F.length(digits) - 1), DIGITS, key, "card")
    checked = lambda p: F.concat(p, F.filter(F.array(*map(F.lit, DIGITS)), lambda d: F.call_function("luhn_check", F.concat(p, d)))[0])
    return refill(found, let(payload, checked))


def phone(found: Column, key: str) -> Column:
    """A number of 8 to 15 digits; the first two, which carry the country or trunk code, stay."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    new = F.concat(F.left(digits, F.lit(2)), permute_text(F.substr(digits, F.lit(3)), DIGITS, key, "phone"))
    return F.when(F.length(digits).between(8, 15), refill(found, new))


def secret(found: Column, key: str) -> Column:
    """An assigned password or token; its name stays."""
    value = F.regexp_extract(found, r"^\w+(?: = |=|: | )[\"']?(.*)$", 1)
    letters = F.regexp_replace(value, "[^A-Za-z0-9]", "")
    return F.concat(F.left(found, F.length(found) - F.length(value)), refill(value, permute_text(letters, ANY_CASE, key, "secret")))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one finding, or the finding itself if it fails the check of its kind."""
    access = F.concat(F.left(found, F.lit(4)), permute_text(F.substr(found, F.lit(5)), UPPER_DIGITS, key, "access key"))
    new = (
        F.when(found.rlike(whole(MAIL)), mail(found, key))
        .when(found.rlike(whole(ADDRESS)), address(found, key))
        .when(found.rlike(whole(LONG_ADDRESS)), long_address(found, key))
        .when(found.rlike(whole(DATE)), date(found, key))
        .when(found.rlike(whole(SOCIAL)), social(found, key))
        .when(found.rlike(whole(NO_CARD)), found)
        .when(found.rlike(whole(PHONE)), phone(found, key))
        .when(found.rlike(whole(ACCESS_KEY)), access)
        .otherwise(secret(found, key))
    )
    return F.coalesce(new, found)


def pseudonymise(df: DataFrame, secret_key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``n_pseudonyms``, how many findings were replaced.

    ``secret_key`` is what the pseudonyms depend on. It is a row of data to Spark, so it stands in no
    plan and no event log. A NULL text stays NULL, with
    0 findings. All else in a text stays as it is. A column named ``n_pseudonyms`` is
    replaced. Repeated rows get equal pseudonyms.
    """
    whole_text, key = F.col(text), F.col(KEY)
    if not secret_key:
        raise ValueError("pseudonyms need a secret key")

    def replaced(part: Column) -> Column:
        """A text without card numbers, and how many findings were replaced in it."""

        def joined(items: Column, new: Column) -> Column:
            pieces = F.zip_with(F.split(part, ANY_KIND, -1), new, lambda gap, p: F.concat(gap, F.coalesce(p, F.lit(""))))
            changed = F.filter(F.zip_with(items, new, lambda a, b: a != b), lambda x: x)
            return F.struct(F.array_join(pieces, "").alias("text"), F.size(changed).alias("n"))

        unchanged = F.struct(part.alias("text"), F.lit(0).alias("n"))
        return let(F.regexp_extract_all(part, F.lit(ANY_KIND), F.lit(0)), lambda items: F.when(F.size(items) == 0, unchanged).otherwise(
            let(F.transform(items, lambda x: pseudonym(x, key)), lambda new: joined(items, new))
        ))

    def around(cards: Column) -> Column:
        """The text with its card numbers and all between them replaced."""
        none = F.size(cards) == 0
        parts = F.transform(F.when(none, F.array(whole_text)).otherwise(F.split(whole_text, one_of(cards), -1)), replaced)
        found = F.when(none, cards).otherwise(F.regexp_extract_all(whole_text, one_of(cards), F.lit(0)))
        new = F.transform(found, lambda x: card(x, key))
        return let(parts, lambda parts: let(new, lambda new: F.struct(
            F.array_join(F.zip_with(parts, new, lambda part, c: F.concat(part["text"], F.coalesce(c, F.lit("")))), "").alias("text"),
            F.aggregate(parts, F.size(new), lambda n, part: n + part["n"]).alias("n"),
        )))

    nothing = F.struct(whole_text.alias("text"), F.lit(0).alias("n"))
    result = F.when(whole_text.isNull(), nothing).otherwise(let(cards_in(whole_text), around))
    one_row = df.sparkSession.createDataFrame([(secret_key,)], f"{KEY} string")
    return df.join(F.broadcast(one_row)).withColumn("n_pseudonyms", result).withColumns(
        {text: F.col("n_pseudonyms.text"), "n_pseudonyms": F.col("n_pseudonyms.n")}
    ).drop(KEY)
