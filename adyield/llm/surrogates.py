"""Replace personal data with surrogates of the same kind and format.

E-mail addresses, phone, card and account numbers, network addresses, secrets
and names after a title or with a common given name are found by pattern, and
so are the words of such a name wherever else they stand in the same document. Each distinct value, and each distinct
word of a name, gets one surrogate from a keyed hash, so the same person or
number reads the same in every document, and different ones stay different:
surrogates that coincide with one another or with a value that occurs in the
texts are drawn again. Everything here is built-in Spark expressions.
"""

from __future__ import annotations

import hmac
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import written

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Señorita|Madame|Mademoiselle|Госпожа"
MALE_TITLES = "Mr|Herr|Señor|Monsieur|Господин"
OTHER_TITLES = "Dr|Doctor|Prof|Professor|Доктор|Профессор"

# Common given names that are no ordinary words or places; one of them starts a name without a title.
FEMALE_GIVEN = (
    "Alice|Alicia|Amanda|Amy|Ana|Andrea|Angela|Anna|Anne|Barbara|Beatriz|Brigitte|Camille|Carmen|Carolyn|Catherine|Chloé|Christine|Claudia|"
    "Cynthia|Deborah|Diane|Donna|Dorothy|Elena|Elizabeth|Emily|Emma|Eva|Françoise|Hannah|Heike|Helen|Ingrid|Isabel|Jane|Janet|Jennifer|Jessica|"
    "Julia|Julie|Karen|Katharina|Kathleen|Laura|Lena|Linda|Lisa|Lucía|Margaret|María|Maria|Marie|Martina|Mary|Michelle|Monika|Nancy|Nathalie|"
    "Nicole|Olivia|Pamela|Patricia|Petra|Rachel|Rebecca|Sabine|Samantha|Sandra|Sarah|Sharon|Silvia|Sophie|Stephanie|Susan|Susanne|Teresa|Ursula|"
    "Анастасия|Анна|Дарья|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна|Юлия"
)
MALE_GIVEN = (
    "Alejandro|Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|Eric|Fernando|François|"
    "Gary|George|Giovanni|Hans|Hugo|Jacob|James|Javier|Jason|Jeffrey|Joachim|John|Jonathan|Joseph|Joshua|José|Juan|Jürgen|Kenneth|Kevin|Klaus|"
    "Larry|Laurent|Luis|Manuel|Markus|Matthew|Michael|Michel|Miguel|Nicholas|Nicolas|Pablo|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|"
    "Robert|Ronald|Ryan|Scott|Stefan|Stephen|Steven|Thomas|Timothy|Tobias|Uwe|Werner|William|Wolfgang|"
    "Александр|Алексей|Андрей|Владимир|Дмитрий|Иван|Михаил|Николай|Олег|Павел|Сергей|Юрий"
)
# Ordinary words that may follow a name with a capital letter.
NO_NAMES = "The|This|That|And|Or|But|In|On|At|For|Of|To|From|With|He|She|It|They|We|You|His|Her|Is|Was|Has|Der|Die|Das|Und|Er|Sie|El|La|Los|Las|Le|Les|Et|Il|Elle|Он|Она|И|В|На"

TITLE = rf"(?<!\p{{L}})(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? )++"
GIVEN_NAME = rf"(?<!\p{{L}})(?:{FEMALE_GIVEN}|{MALE_GIVEN})(?= )"
# A capitalised word of a name (no possessive s), one or more initials, and what may stand before a surname.
WORD = rf"(?!(?:{NO_NAMES})(?!\p{{L}}))" + r"\p{Lu}(?:[\p{L}\p{M}]|['’](?=\p{Lu}\p{L}|\p{L}{3}))++"
INITIALS = r"(?:\p{Lu}\.)++(?= \p{Lu})"
PARTICLES = "(?:(?:de|del|la|las|los|da|das|do|dos|di|du|van|von|den|der|ter|bin|al) )*+"
PART = f"{PARTICLES}(?:{INITIALS}|{WORD}(?:-{WORD})*+)"

# Neither inside a longer number nor at its end.
ALONE = r"(?<![\w+])(?<!\d[.,/-])", r"(?!\w|[.,/-]\d)"
PHONES = [
    r"(?<![\w+])(?:(?:\+\d{1,3}|\d)[ .-]?)?\(\d{2,5}\)[ .-]?(?:\d{3}[ .-]\d{2}[ .-]\d{2}|\d{3,4}[ .-]?\d{3,4})(?!\w)",
    r"(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)",
    # 212-555-0187, 1 212 555 0187
    r"(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}".join(ALONE),
    # 8 495 123-45-67
    r"(?:8[ -])?\d{3}[ -]\d{3}-\d{2}-\d{2}".join(ALONE),
    # 030 12345678, 0171-1234567, 020 7946 0958; dates start with two digits or four
    r"0\d{2,4}[ ./-]\d{3,4}(?:[ .-]?\d{2,4}){1,2}".join(ALONE),
    # 01 23 45 67 89
    r"0\d(?:[ .-]\d{2}){4}".join(ALONE),
]

# Kinds in order of precedence. None starts inside a word or a number.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,127}+",
    "secret": r"\b(?:AKIA[A-Z0-9]{16}|(?i:password|passwd|secret|token|api_key)\s{0,2}[=:]\s{0,2}[\"']?[\w+/-]{8,})(?!\w)",
    "name": f"{TITLE}{PART}(?: {PART})*+|{GIVEN_NAME}(?: {PART}){{1,3}}+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "phone": "|".join(PHONES),
    "card": r"(?<![\w.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\w-])",
    "id_number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
# A look at the first character spares most places the longer tests.
STARTS = {"secret": "[AaPpSsTt]", "name": r"\p{Lu}", "iban": "[A-Z]"} | dict.fromkeys(["address", "phone", "card", "id_number"], r"[\d+(]")
ANY = "|".join(f"(?={first})(?:{'|'.join(PATTERNS[k] for k in kinds)})" for first, kinds in groupby(PATTERNS, lambda k: STARTS.get(k, r"[\w.%+-]")))

GIVEN = {
    ("female", "latin"): "Anna Clara Elena Emma Eva Ida Julia Laura Lena Lucia Maria Nora Olga Rosa Sara Vera",
    ("male", "latin"): "Adam Anton Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Marco Oscar Paul Simon Victor",
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
    ("male", "cyrillic"): "Антон Борис Иван Игорь Олег Павел Пётр Юрий",
}
ROLES = ["surname", "female", "male"]  # what a word of a name is; given names by gender
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we li ru", "cyrillic": "ба де ви го ка ле ми но па ре си то ва зе ли ру"}
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"]


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\u001f", F.lit(key), *(p.cast("string") for p in parts)), 512)


def _draw(digest: Column, place: Column | int) -> Column:
    """A number from 0 to 65535 out of a digest; places repeat after 62."""
    at = F.lit(place) if isinstance(place, int) else place
    return F.conv(F.substr(digest, F.pmod(at * 2, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int")


def _pick(words: str, number: Column) -> Column:
    choices = words.split()
    return F.element_at(F.array(*map(F.lit, choices)), F.pmod(number, F.lit(len(choices))) + 1)


def _same_format(value: Column, digest: Column) -> Column:
    """Each digit or letter replaced by another of its alphabet; hexadecimal values stay hexadecimal."""
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def swap(c: Column, i: Column) -> Column:
        out = c
        for letters in ALPHABETS:
            size = F.when(hexadecimal, 6).otherwise(len(letters)) if letters[0] == "a" else F.lit(len(letters))
            out = F.when(F.instr(F.lit(letters), c) > 0, F.substr(F.lit(letters), F.pmod(_draw(digest, i), size) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _card(value: Column, digest: Column) -> Column:
    """Same first digit and grouping, with a valid check digit."""
    body = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(_same_format(value, digest), F.lit(2), F.length(value) - 2))
    fits = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(body, "[ -]", ""), d)))
    return F.concat(body, F.element_at(fits, 1))


def _name_word(value: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    """A surname or given name of the same script; each further attempt draws from 16 times as many."""
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    out = F.lit(None)
    for alphabet, syllables in SYLLABLES.items():
        drawn = [_pick(syllables, _draw(digest, 3 * i)) for i in range(16)]
        more = [F.when(attempt > i, syllable) for i, syllable in enumerate(drawn[5:15])]
        out = F.when((script == alphabet) & (kind == "surname"), F.initcap(F.concat_ws("", *drawn[:5], *more))).otherwise(out)
        for gender in ROLES[1:]:
            given = F.concat_ws("", _pick(GIVEN[gender, alphabet], _draw(digest, 45)), F.when(attempt > 0, drawn[0]), *more)
            out = F.when((script == alphabet) & (kind == gender), given).otherwise(out)
    return out


def _parts(value: Column) -> Column:
    """What gets a surrogate of its own: each word of a name with its role, any other value as a whole.

    Bare repeats of names have no parts, as the whole name has them all.
    """
    words = F.split(F.regexp_replace(value, f"^{TITLE}", ""), " ")
    gender = F.when(value.rlike(rf"^(?:(?:{OTHER_TITLES})\.? )*+(?:{FEMALE_TITLES}|{FEMALE_GIVEN})(?!\p{{L}})"), "female").otherwise("male")

    def with_role(word: Column, i: Column) -> Column:
        role = F.when(i == F.size(words) - 1, "surname").otherwise(gender)
        return F.transform(F.split(word, "-"), lambda w: F.struct(w.alias("value"), role.alias("role")))

    named = F.filter(F.flatten(F.transform(words, with_role)), lambda part: part["value"].rlike(f"^{WORD}$"))
    whole = F.array(F.struct(value.alias("value"), F.lit(None).cast("string").alias("role")))
    return F.when(value.rlike(f"^(?:{PATTERNS['name']})$"), named).when(value.rlike(f"^(?:{ANY})$"), whole).otherwise(F.slice(whole, 1, 0))


def _with_bare_names(text: Column) -> Column:
    """The pattern of all values in a text, the words of its names included."""
    names = F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0))
    words = F.array_distinct(F.filter(F.flatten(F.transform(names, _parts)), lambda part: part["role"].isNotNull())["value"])
    word = F.concat(F.lit("(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}_])"))
    bare = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{M}\p{N}_])(?=\p{Lu})"), word, F.lit("(?:[ -]"), word, F.lit(")*+"))
    return F.when(F.size(words) > 0, bare).otherwise(ANY)


def _replaced(value: Column, known: Column, key: str) -> Column:
    """The surrogate of a value, or of each word of a name; titles and particles stay, initials change."""
    order = sorted("ABCDEFGHIJKLMNOPQRSTUVWXYZ", key=lambda c: hmac.digest(key.encode(), c.encode(), "sha256"))

    def swap(word: Column) -> Column:
        changed = F.translate(word, "".join(order), "".join(order[1:] + order[:1]))
        return F.coalesce(known[word], F.when(word.rlike(r"^(?:\p{Lu}\.)+$"), changed).otherwise(word))

    words = F.split(value, r"(?<=[ -])|(?=[ -])")
    return F.coalesce(known[value], F.array_join(F.transform(words, swap), ""))


def kind_of(value: Column) -> Column:
    """The first kind whose pattern covers the whole value."""
    return reduce(lambda out, k: F.when(value.rlike(f"^(?:{PATTERNS[k]})$"), k).otherwise(out), reversed(PATTERNS), F.lit(None))


def surrogate(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The keyed surrogate of a value; another one for each attempt."""
    digest = _digest(key, kind, value, attempt)
    fixed = F.regexp_extract(value, r"^(AKIA|\w+\s{0,2}[=:]\s{0,2}[\"']?|\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d{2}))?", 1)
    rest = F.concat(fixed, _same_format(F.substr(value, F.length(fixed) + 1), digest))
    local = _same_format(F.substring_index(value, "@", 1), digest)
    mail = F.concat(local, F.lit("@mail"), F.pmod(_draw(digest, 40), F.lit(1000)), F.lit(".example.com"))
    address = F.concat_ws(".", *(F.pmod(_draw(digest, i), F.lit(254)) + 1 for i in (0, 3, 6, 9)))
    out = F.when(kind == "email", mail).when(kind == "address", address).when(kind == "card", _card(value, digest))
    out = out.when(kind.isin(ROLES), _name_word(value, kind, digest, attempt)).otherwise(rest)
    # Where a format is nearly used up, a longer surrogate is better than an ambiguous one.
    return F.when(attempt >= 10, F.concat(out, F.lit("-"), F.substr(digest, F.lit(1), F.lit(12)))).otherwise(out)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One distinct ``surrogate`` for each distinct ``value``, none of them a value that occurs itself.

    A column ``role`` may mark words of names; a word in several roles gets a
    surrogate for the most frequent one.
    """
    role = F.col("role") if "role" in values.columns else F.lit(None).cast("string")
    uses = values.groupBy("value").agg(*(F.count_if(role == r).alias(r) for r in ROLES))
    most = F.greatest(*ROLES)
    kind = F.coalesce(*(F.when((most > 0) & (F.col(r) == most), r) for r in ROLES), kind_of(F.col("value")))
    known = written(uses.select("value", kind.alias("kind")), "found-values")
    drawn = known.withColumn("attempt", F.lit(0))
    taken = known.select(F.col("value").alias("surrogate"), F.lit(True).alias("occurs"))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), F.col("attempt"), key))
        drawn = written(drawn, "surrogates")
        owner = drawn.groupBy("surrogate").agg(F.min_by("value", F.struct(-F.col("attempt"), "value")).alias("owner"), F.count("*").alias("n"))
        clashes = owner.where("n > 1").select("surrogate", "owner", F.lit(False).alias("occurs")).unionByName(
            owner.join(taken, "surrogate").select("surrogate", F.lit(None).cast("string").alias("owner"), "occurs")
        )
        clashes = written(clashes.groupBy("surrogate").agg(F.min("owner").alias("owner"), F.max("occurs").alias("occurs")), "clashes")
        if clashes.isEmpty():
            return drawn.select("value", "surrogate")
        again = F.col("occurs").isNotNull() & (F.col("occurs") | (F.col("value") != F.col("owner")))
        drawn = drawn.join(clashes, "surrogate", "left").select("value", "kind", (F.col("attempt") + again.cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced, and ``n_replaced``.

    All other columns pass through (one named ``n_replaced`` is replaced).
    Texts without personal data, NULL and empty ones included, stay as they
    are, with ``n_replaced`` 0. Repeated rows change alike. An empty table
    gives no rows.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select(*columns).withColumnsRenamed({c: f"own_{c}" for c in columns if c.startswith("found_")})
    has = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    plain = docs.where(~has).withColumn("n_replaced", F.lit(0))
    found = F.regexp_extract_all("text", F.col("found_pattern"), F.lit(0))
    # Documents with the same list of values, copies above all, share one look-up.
    listed = docs.where(has).withColumn("found_pattern", _with_bare_names(F.col("text"))).withColumn("found_values", found).withColumn("found_key", F.sha2(F.array_join("found_values", "\u001f"), 256))
    lists = listed.groupBy("found_key").agg(F.first("found_values").alias("found_values"))
    parts = F.flatten(F.transform(F.array_distinct("found_values"), _parts))
    lists = written(lists.select("found_key", F.inline(parts)), "value-lists")
    pairs = lists.select("found_key", "value").join(assign_surrogates(lists, key), "value").groupBy("found_key")
    maps = written(pairs.agg(F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias("found_map")), "replacements")
    gaps = F.split("text", F.col("found_pattern"), -1)
    swapped = F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(_replaced(F.get("found_values", i), F.col("found_map"), key), F.lit(""))))
    changed = listed.join(maps, "found_key").withColumn("text", F.array_join(swapped, "")).withColumn("n_replaced", F.size("found_values"))
    return changed.select(*docs.columns, "n_replaced").unionByName(plain).toDF(*columns, "n_replaced")
