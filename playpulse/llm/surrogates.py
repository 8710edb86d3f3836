"""Replacing personal data and secrets by surrogates.

Each entity found in a text gets a stand-in of its own kind: a telephone number stays a
number in the same format, a woman's name a woman's name in the same script. Stand-ins
follow from a secret key and the entity itself, not its spelling: a number has the same
one in every format, and a surname the same one with any form of address or first name.
A check over all entities makes sure that no two share one and none is another's real
value. Once a text names a person in full, bare mentions of the names are replaced too.
All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.common import stored

#: Forms of address, and first names that show a person without one.
TITLES = {"man": "Mr|Mister|Herrn?|Monsieur|Señor|г-н|господин",
          "woman": "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Señorita|г-жа|госпожа",
          "any": "Dr|Prof"}
GIVEN = {
    "man": "Adam|Alan|Albert|Alexander|Andreas|Andrew|Anthony|Antonio|Arthur|Benjamin|Brian|Carlos|Charles|Christian|"
           "Christopher|Claude|Daniel|David|Dennis|Diego|Donald|Edward|Eric|Fernando|Francisco|François|Frank|Friedrich|Gary|"
           "George|Hans|Heinrich|Henry|Jack|Jacques|James|Jason|Javier|Jean|Jeffrey|Johann|John|Jonathan|José|Joseph|Joshua|Juan|"
           "Jürgen|Karl|Kenneth|Kevin|Klaus|Larry|Louis|Luis|Manuel|Mark|Matthew|Michael|Michel|Miguel|Nicholas|Pablo|Patrick|"
           "Paul|Pedro|Peter|Philippe|Pierre|Raymond|Richard|Robert|Ronald|Ryan|Samuel|Scott|Stefan|Stephen|Steven|Thomas|"
           "Timothy|Walter|William|Wolfgang",
    "woman": "Amanda|Amy|Andrea|Angela|Anna|Anne|Barbara|Betty|Brigitte|Carmen|Carol|Catherine|Christine|Claudia|Deborah|Donna|"
             "Dorothy|Elena|Elizabeth|Emily|Emma|Françoise|Hannah|Heather|Helen|Ingrid|Isabel|Jane|Janet|Jennifer|Jessica|Julia|"
             "Julie|Karen|Katherine|Kimberly|Laura|Linda|Lisa|Lucía|Margaret|María|Maria|Marie|Martha|Mary|Melissa|Michelle|Monika|"
             "Nancy|Nathalie|Nicole|Olivia|Pamela|Patricia|Petra|Rachel|Rebecca|Ruth|Sabine|Samantha|Sandra|Sarah|Sharon|Sophie|"
             "Stephanie|Susan|Teresa|Ursula|Victoria",
}
TITLE, FIRST_NAME = "|".join(TITLES.values()), "|".join(GIVEN.values())
NAME = rf"(?!(?:{TITLE})\b)\p{{Lu}}(?:\p{{L}}|['’-]\p{{Lu}})++"
#: What stands before a secret, and the secret: up to the closing quote or a space. One
#: that is masked already is none.
LABEL = r"""(?=[AaPpSsTt])(?i:pass(?:word|wd|phrase|code)|pwd|(?<=_)pass|token|secret(?:[_-]?access)?(?:[_-]?key)?|(?:api|access|private|auth)[_-]?key)""" \
        r"""(?:\\?["'])?+\s*+(?:=>|[=:])\s*+(?:\\?["'])?+"""
SECRET = r"""(?![*•●]+(?:[\s"',;\\]|$))(?:(?<=["'])(?:[^"'\n\\]|\\(?!["'])){6,200}+(?=\\?["'])|(?:[^\s"',;\\]|\\(?!["'])){6,}+)"""
#: What counts as an entity, by kind. Java regular expressions without groups; the first
#: character is tested first, as most places in a text fail there. Repeated alternatives are
#: possessive or bounded, as Java takes stack for each repetition else.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}",
    "secret": rf"{LABEL}{SECRET}|\bAKIA[0-9A-Z]{{16}}\b",
    "address": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b",
    # With a country code, after a word such as "phone", or in a format usual in a country.
    "phone": r"(?=[+(\d])(?:(?:\+|\b00)[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ ./-]?\d{2,4}){2,4}\b"
             r"|(?<=(?i:tel|phone|mobile|fax|call)[.:]{0,2} {0,2})\(?\d(?:[ ./()-]{0,2}\d){6,14}\b"
             r"|(?<![\w.+-])(?:\(\d{3}\) ?|(?:1[ .-])?\d{3}[ .-])\d{3}[ .-]\d{4}\b(?![.-]?\d)"
             r"|(?<![\w.+-])(?:0[1-9](?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})\b(?![.-]?\d))",
    "card": r"\b(?:\d[ -]?){12,18}\d\b",
    "person": rf"(?=[\p{{Lu}}г])(?<!\p{{L}})(?:(?:{TITLE})\b\.? {NAME}|(?:{FIRST_NAME})(?= \p{{Lu}})(?= (?:\p{{Lu}}\. )?{NAME}))"
              rf"(?: (?:{NAME}|\p{{Lu}}\.(?= \p{{Lu}}))){{0,2}}",
}
ANY = "|".join(KINDS.values())
#: Country codes have one to three digits, which the first ones tell.
COUNTRY = r"^(?:\\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\\d\\d\\d)"
#: Made-up names are put together from these; the last part of a family name in Cyrillic
#: script shows the gender.
FIRST = {"man": ["Adrian", "Boris", "David", "Felix", "Henry", "Martin", "Oscar", "Victor"],
         "woman": ["Alice", "Clara", "Diana", "Emma", "Julia", "Nora", "Sophie", "Vera"]}
LATIN = ["ba", "del", "fen", "gar", "hol", "kem", "lin", "mor", "nes", "pol", "ran", "sil", "tor", "ul", "vas", "win"]
CYRILLIC = ["ба", "дел", "фен", "гар", "хол", "кем", "лин", "мор", "нес", "пол", "ран", "сил", "тор", "ул", "вас", "зин"]
#: What the characters of a value are swapped for, by sort; the first that fits counts.
ALPHABETS = [
    ("[0-9]", "0123456789"), ("[a-z]", "abcdefghijklmnopqrstuvwxyz"), ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"[\\p{IsCyrillic}&&\\p{Lu}]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"), (r"\\p{IsCyrillic}", "абвгдежзиклмнопрстуфхцчшыэюя"),
    (r"\\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχψω"), (r"\\p{IsHan}", "天地山水火木金土日月星風雨雪花草東西南北上下左右大小高長"),
    (r"\\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてと"), (r"\\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテト"),
    (r"\\p{IsHangul}", "가나다라마바사아자차카타파하고노도로모보"), (r"\\p{IsArabic}", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"),
    (r"\\p{IsHebrew}", "אבגדהוזחטיכלמנסעפצקרשת"), (r"\\p{IsDevanagari}", "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह"),
    (r"\\p{Lu}", "ÀÁÂÄÇÈÉÊËÌÍÎÏÑÒÓÔÖÙÚÛÜ"), (r"\\p{L}", "àáâäçèéêëìíîïñòóôöùúûü"),
]
MARKS = "!#$%&()*+-/<=>?@^_~"
MAX_TRIES = 30


def quoted(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def digit(i: str) -> str:
    """SQL for byte ``i`` of the keyed hash in the column ``h``, 0 to 255."""
    return f"cast(conv(substr(h, int({i}) % 64 * 2 + 1, 2), 16, 10) as int)"


def disguised(value: str, marks: bool = False) -> str:
    """SQL that swaps every digit and letter of ``value`` for one of its script, and on
    request every other mark too."""
    known = [*ALPHABETS, *([(r"\\S", MARKS)] if marks else [])]
    cases = " ".join(f"when c rlike '{sort}' then substr('{letters}', 1 + {digit('i')} % {len(letters)}, 1)"
                     for sort, letters in known)
    return f"array_join(transform(split({value}, ''), (c, i) -> case {cases} else c end), '')"


def syllables(parts: list[str], n: str) -> str:
    """SQL for a word of ``n`` syllables, none for 0."""
    return f"array_join(transform(slice(sequence(1, {n} + 1), 1, {n}), (x, i) -> {quoted(parts)}[{digit('i')} % {len(parts)}]), '')"


def first_name(kind: str) -> str:
    return f"concat({quoted(FIRST[kind])}[{digit('63')} % {len(FIRST[kind])}], {syllables(LATIN, '2 * tries')})"


#: SQL for the surrogate of the column ``entity`` with the keyed hash ``h``. All kinds
#: but addresses get longer with further tries; those go on to unassigned ranges.
SURROGATE = f"""case
    when kind = 'email' then concat({disguised("split(entity, '@')[0]")}, if(tries > 0, lower(substr(h, 100, 6)), ''), '@example.org')
    when kind = 'secret' and entity like 'AKIA%' then concat('AKIA', {disguised('substr(entity, 5)')})
    when kind = 'secret' then concat({disguised('entity', marks=True)}, substr(h, 1, tries))
    when kind = 'address' then concat_ws('.', if(tries = 0, 10, 240 + {digit('0')} % 15), {digit('1')}, {digit('2')}, {digit('3')})
    when kind = 'number' then concat(2 + {digit('60')} % 8, {disguised("concat(substr(entity, 2), repeat('0', greatest(tries - 5, 0)))")})
    when entity rlike '\\\\p{{IsCyrillic}}' then concat(initcap({syllables(CYRILLIC, '4 + tries')}), 'ов')
    when kind = 'man' then {first_name('man')}
    when kind = 'woman' then {first_name('woman')}
    else initcap({syllables(LATIN, '4 + tries')}) end"""


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for the distinct ``kind`` and ``entity`` of ``entities``.

    A surrogate that another entity has, or that occurs as a real value, is drawn again;
    surrogates get longer with further tries, so they never run out.
    """
    known = stored(entities.select("kind", "entity").distinct().withColumn("tries", F.lit(0)))
    for _ in range(MAX_TRIES):
        keyed = known.withColumn("h", F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "tries"), 512))
        drawn = stored(keyed.withColumn("surrogate", F.expr(SURROGATE)).drop("h"))
        taken = drawn.groupBy(F.lower("surrogate").alias("s")).agg(F.min(F.struct("kind", "entity")).alias("owner"))
        real = drawn.select(F.lower("entity").alias("s"), F.lit(True).alias("real")).distinct()
        clash = drawn.join(taken, F.lower("surrogate") == taken.s).drop("s").join(
            real, F.lower("surrogate") == real.s, "left").withColumn(
            "clash", (F.struct("kind", "entity") != F.col("owner")) | F.col("real").isNotNull())
        known = stored(clash.select("kind", "entity", "surrogate", "clash",
                                    (F.col("tries") + F.col("clash").cast("int")).alias("tries")))
        if known.where("clash").isEmpty():
            return known.select("kind", "entity", "surrogate")
        known = known.select("kind", "entity", "tries")
    raise RuntimeError("a kind of surrogate has fewer values than there are entities")


def entities_of(values: DataFrame) -> DataFrame:
    """``values`` (doc_id, value) with the ``kind`` and ``entity`` of each; ``part`` is
    what the surrogate stands for: the value, or one name of a person."""
    value, digits = F.col("value"), F.regexp_replace("value", r"\D", "")
    secret = F.regexp_replace("value", f"^{LABEL}", "")
    # Without country code and the 0 or 1 that is dialled before an area.
    dialled = F.regexp_replace(F.regexp_replace("value", COUNTRY.replace("\\\\", "\\"), ""), r"\D", "")
    number = F.when(value.rlike(r"^(?:\+|00|\()") | (F.length(digits) < 13),
                    F.regexp_replace(dialled, r"^(?:0|1(?=\d{10}$))", "")).otherwise(digits)
    named = values.withColumn("kind", F.when(value.rlike(f"^(?:{LABEL}|AKIA)"), "secret")
                              .when(value.contains("@"), "email").when(value.rlike(f"^(?:{KINDS['address']})$"), "address")
                              .when(value.rlike(r"^[+(\d]"), "number").otherwise("person"))
    whole = named.where("kind != 'person'").select(
        "doc_id", "value", F.col("value").alias("part"), "kind",
        F.when(F.col("kind") == "secret", secret).when(F.col("kind") == "number", number).otherwise(F.lower("value")).alias("entity"))
    woman = value.rlike(rf"^(?:{TITLES['woman']})\b") | (
        ~value.rlike(rf"^(?:{TITLES['man']})\b") & value.rlike(rf"(?<!\p{{L}})(?:{GIVEN['woman']})(?!\p{{L}})"))
    names = F.split(F.regexp_replace("value", rf"^(?:{TITLE})\b\.? ", ""), " ")
    people = named.where("kind = 'person'").select("doc_id", "value", woman.alias("woman"), F.size(names).alias("n"),
                                                   F.posexplode(names).alias("at", "part")).where("part not like '%.'")
    kind = F.when(F.col("at") == F.col("n") - 1, "family").when(F.col("woman"), "woman").otherwise("man")
    # Russian surnames of women end in one letter more.
    base = F.regexp_replace(F.lower("part"), "(?<=ов|ев|ёв|ин)а$", "")
    return whole.unionByName(people.select("doc_id", "value", "part", kind.alias("kind"), base.alias("entity"), "woman"), True)


def in_format(value: Column, entity: Column, surrogate: Column) -> Column:
    """The digits of ``surrogate`` in place of those that end ``value``."""
    before = F.length(F.regexp_replace(value, r"\D", "")) - F.length(entity)
    at = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"\D", "")) - before
    swapped = F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\d") & (at(i) >= 0), F.substring(surrogate, at(i) + 1, F.lit(1))).otherwise(c))
    return F.concat(F.array_join(swapped, ""), F.substring(surrogate, F.length(entity) + 1, F.length(surrogate)))


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_found, text): each text with surrogates in place of its entities.

    Texts without entities, null and empty ones included, stay as they are with 0 found.
    Rows that share an id are replaced alike.
    """
    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    values = given.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("value")).distinct()
    parts = stored(entities_of(stored(values)))
    known = parts.join(surrogates(parts, key), ["kind", "entity"])
    new = F.when(F.col("kind") == "secret", F.concat(F.regexp_extract("value", f"^(?:{LABEL})?", 0), "surrogate")) \
        .when(F.col("kind") == "number", in_format(F.col("value"), F.col("entity"), F.col("surrogate"))) \
        .when(F.col("woman") & F.col("entity").rlike(r"\p{IsCyrillic}"), F.concat("surrogate", F.lit("а"))).otherwise(F.col("surrogate"))
    person = F.col("kind").isin("family", "man", "woman")
    spelt = known.select("doc_id", "part", "kind", person.alias("person"), new.alias("new"))
    capitals = spelt.where("person").withColumn("part", F.upper("part")).withColumn("new", F.upper("new"))
    own = spelt.union(capitals).groupBy("doc_id", "part").agg(F.min_by("new", F.struct("kind", "new")).alias("new"), F.max("person").alias("person")) \
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("part", "new"))).alias("_map"),
                               F.array_join(F.collect_list(F.when(F.col("person"), F.col("part"))), "|").alias("_names"))
    # Texts are taken apart at the entities and bare names, and put together again with the surrogates.
    bare = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), "_names", F.lit(")(?: (?:"), "_names", F.lit(r"))*(?![\p{L}\p{N}])"))
    pattern = F.when(F.col("_names") == "", F.lit(ANY)).otherwise(bare)
    by_name = lambda v: F.array_join(F.transform(F.split(v, " "), lambda w: F.coalesce(F.element_at("_map", w), w)), " ")
    stand_ins = F.transform(F.col("_found"), lambda v: F.coalesce(F.element_at("_map", v), by_name(v)))
    gaps = F.split("text", pattern, -1)
    joined = F.array_join(F.flatten(F.zip_with(gaps, stand_ins, lambda g, s: F.array(g, F.coalesce(s, F.lit(""))))), "")
    return given.join(own, "doc_id", "left").withColumn(
        "_found", F.when(F.col("_map").isNotNull(), F.regexp_extract_all("text", pattern, F.lit(0)))).select(
        "doc_id", F.coalesce(F.size("_found"), F.lit(0)).cast("long").alias("n_found"),
        F.when(F.col("_map").isNull(), F.col("text")).otherwise(joined).alias("text"))
