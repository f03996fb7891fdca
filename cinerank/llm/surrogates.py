"""Replaces personal data and credentials by surrogates of the same kind and form.

A surrogate is derived from the entity and a secret key, so that an entity gets the same
one in every document. Distinct entities get distinct surrogates: candidates that two
entities share, or that some document holds as a real entity, are drawn again. Digits
stay digits, letters stay letters of the same case; cards pass their check sum, network
addresses stay valid, names keep their script and the gender of their title. Each word
of a name has its own surrogate, so that names which share a surname still do.

Names are found behind a title, or where a common given name stands before another
capitalised word. They run over all capitalised words that follow but those that usually
start a sentence, which may take in a word too many. Wherever the document holds one of
their words again, it is replaced as well; words like "May" only with a title or beside
another word of a name. A rare given name without any title in the document is not found.

Everything runs as DataFrame expressions. Texts are searched where they are read; only
entities are shuffled, and the few texts that hold any meet their surrogates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.names import EVERYDAY, GIVEN_NAMES, NO_NAMES, TITLES
from cinerank.llm.text import same
from cinerank.session import checkpoint_root

_ALONE = r"(?![\p{L}\p{M}\p{N}])"
_START = r"(?<![\p{L}\p{M}\p{N}])"


def _titles(*genders: str) -> str:
    """The form of titles that tell one of the genders; "M." has its full stop, unlike an amount such as "5 M."."""
    words = "|".join(title for gender in genders for title in TITLES[gender])
    return rf"(?:(?:{words})\.? |(?<!\d )M\. )" if "m" in genders else rf"(?:{words})\.? "


_TITLE = _titles(*TITLES)
_OTHER_WORDS = "|".join([*NO_NAMES, *(title for titles in TITLES.values() for title in titles)])
_FULL_WORD = rf"(?!(?:{_OTHER_WORDS}){_ALONE})(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{L}}\p{{M}}]+"
_WORD = rf"{_FULL_WORD}|\b\p{{Lu}}\."
# What may stand before a word of a name: particles, which stay, and initials.
_BEFORE = r"(?:(?:von|van|vom|zu|zur|der|den|ter|ten|de|del|della|di|da|du|des|dos|la|las|los|le|y) |d['’]|\p{Lu}\. ?)*"
_NAME = rf"{_BEFORE}{_FULL_WORD}(?:[ -]{_BEFORE}{_FULL_WORD})*(?: \p{{Lu}}\.)?"
_GIVEN = rf"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
# A name that a reader can tell by its title or its first word.
_EVIDENT = rf"{_START}(?:{_TITLE}{_NAME}|(?=\p{{Lu}}){_GIVEN}(?:-{_FULL_WORD})?(?: \p{{Lu}}\.)* {_NAME})"
# National phone numbers as written in North America, France, Germany and Britain, and Spain. Without any
# separator only those with a leading 0 are told from plain numbers, and round millions are none.
_NATIONAL = (r"(?:1[ .-])?[2-9]\d{2}(?<dash>[ .-])[2-9]\d{2}\k<dash>\d{4}",
             r"0[1-9](?<gap>[ .-]?)\d{2}(?:\k<gap>\d{2}){3}|0[1-9]\d{8,10}",
             r"(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))(?=(?:[ -]?\d){5})(?:\d{6,8}(?:-\d{1,5})?|\d{2,5}(?:[ -]\d{2,5}){1,3}|\d{5})",
             r"(?<!\d )(?:[6-9]\d{2}(?<space>[ -])(?!\d{3} 000)(?:\d{3}\k<space>\d{3}|\d{2}(?:\k<space>\d{2}){2})|[89]\d \d{3} \d{2} \d{2})(?! \d)")
# Kinds of entities and their forms; where two fit, the earlier one counts.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+",
    "secret": r"(?<=(?i:password|passwd|token|secret|api_key|apikey)\s?[=:]\s?[\"']?)[A-Za-z0-9+/_-]{8,}"
              r"|\bAKIA[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{20,}|\bsk-[A-Za-z0-9]{20,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "phone": r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
             rf"|(?<![\w+]|\d[.,:/-])(?:{'|'.join(_NATIONAL)})(?!\w|[.,:/-]\d)",
    "card": r"(?<!\w)(?:\d{4}[ -]?){3}\d{1,7}(?!\w)",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
ENTITY = "|".join(f"(?:{form})" for form in KINDS.values())
# A quick test that every text with an entity passes.
_HINT = r"[@\d]|AKIA|gh._|sk-|[=:]"

# Building blocks of names by script: syllables, then endings of female and of male names.
_SYLLABLES = {
    "latin": ("ba be da do ka la le ma mi na ne ra ro sa ta va".split(), "lina", "ron"),
    "cyrillic": ("ба бе да до ка ла ле ма ми на не ра ро са та ва".split(), "лина", "рон"),
    "greek": ("βα βε δα δο κα λα λε μα μι να νε ρα ρο σα τα φα".split(), "λινα", "ρος"),
}


def _kind(entity: Column) -> Column:
    """The first kind whose form the entity has; secrets known by the word before them have none of their own."""
    own = {kind: form for kind, form in KINDS.items() if kind != "secret"}
    return reduce(lambda rest, item: F.when(entity.rlike(rf"^(?:{item[1]})$"), item[0]).otherwise(rest),
                  reversed(own.items()), F.lit("secret"))


def _byte(digest: Column, at: Column) -> Column:
    """One of the 64 bytes of a SHA-512 digest in hex, as a number."""
    return F.conv(F.substring(digest, at % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_form(entity: Column, digest: Column, fixed: Column) -> Column:
    """Each digit and letter behind the first ``fixed`` characters replaced by another of its sort."""
    letters = F.when(entity.rlike("^[0-9a-f]+$"), 6).otherwise(26)

    def replaced(char: Column, at: Column) -> Column:
        drawn = _byte(digest, at) + F.floor(at / 64).cast("int")
        return F.when(at < fixed, char).when(char.rlike("[0-9]"), (drawn % 10).cast("string")) \
            .when(char.rlike(r"\p{Lu}"), F.char(F.lit(65) + drawn % 26)) \
            .when(char.rlike(r"\p{L}"), F.char(F.lit(97) + drawn % letters)).otherwise(char)
    return F.array_join(F.transform(F.split(entity, ""), replaced), "")


def _with_check_digit(card: Column) -> Column:
    """The card number with its last digit set so that the Luhn sum is a multiple of ten."""
    digits = F.reverse(F.split(F.regexp_replace(F.left(card, F.char_length(card) - 1), r"\D", ""), ""))
    doubled = F.transform(digits, lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.concat(F.left(card, F.char_length(card) - 1), ((10 - total % 10) % 10).cast("string"))


def _of_script(word: Column, of: Callable[[str], Column]) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), of("cyrillic")).when(word.rlike(r"\p{IsGreek}"), of("greek")).otherwise(of("latin"))


def _stem(word: Column, digest: Column, attempt: int) -> Column:
    """Syllables of the word's script, one more at each attempt; with an ending they stand for a word of a name."""
    return _of_script(word, lambda script: F.concat(*[
        F.get(F.array(*map(F.lit, _SYLLABLES[script][0])), _byte(digest, F.lit(i)) % 16) for i in range(4 + attempt)]))


def _made_up(word: Column, stem: Column, female: Column) -> Column:
    """The stem with the gender's ending, in capitals where the word is; of an initial, the first letter."""
    whole = F.concat(stem, _of_script(word, lambda script: F.when(female, _SYLLABLES[script][1]).otherwise(_SYLLABLES[script][2])))
    return F.when(word.endswith("."), F.concat(F.upper(F.left(stem, F.lit(1))), F.lit("."))) \
        .when(word == F.upper(word), F.upper(whole)).otherwise(F.initcap(whole))


def _filled(text: Column, form: Column | str, new: Column) -> Column:
    """The text with its parts of a form replaced by new ones, in order."""
    return F.array_join(F.zip_with(F.split(text, form), new, lambda gap, part: F.concat(gap, F.coalesce(part, F.lit("")))), "")


def _candidate(entity: Column, kind: Column, key: str, attempt: int) -> Column:
    """The surrogate of an entity at a given attempt; every eighth attempt is longer by one character, for words of names each by a syllable."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), kind, entity), 512)
    longer = F.lit("x" * (attempt // 8))
    host = F.regexp_extract(entity, r"(\.[^.@]+)$", 1)
    octets = F.array_join(F.array(*[(_byte(digest, F.lit(i)) % 254 + 1).cast("string") for i in range(4)]), ".")
    formed = _same_form(entity, digest, F.when(kind == "iban", 2).when(kind == "phone", F.char_length(F.regexp_extract(entity, r"^(\+\d{1,3}[ .(-]|\(?0)", 1)))
                        .when(entity.startswith("AKIA"), 4).otherwise(0))
    return F.when(kind == "email", F.concat(longer, _same_form(F.left(entity, F.char_length(entity) - F.char_length(host)), digest, F.lit(0)), host)) \
        .when(kind == "address", octets).when(kind == "card", _with_check_digit(formed)) \
        .when(kind == "word", _stem(entity, digest, attempt)).otherwise(F.concat(formed, longer))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to the distinct rows of ``entity``, ``kind`` and ``female``: none occurs twice or is an entity itself.

    For names this holds for each of their words, whatever its case and gender; initials
    only get another letter. Entities and words whose candidate is taken draw again, the
    others keep theirs; the rounds end when none is left.
    """
    checkpoint_root(entities.sparkSession)
    entities = entities.select("entity", "kind", "female").distinct().checkpoint()
    rest = F.regexp_replace("entity", f"^{_TITLE}", "")
    words = entities.where("kind = 'name'").select("entity", "kind", "female", F.posexplode(F.regexp_extract_all(rest, F.lit(_WORD), F.lit(0))).alias("at", "word"))
    endings = "|".join(ending for _, *both in _SYLLABLES.values() for ending in both)
    real = entities.where("kind != 'name'").select("entity", "kind", F.col("entity").alias("surrogate")).unionByName(
        words.select(F.lower("word").alias("entity"), F.lit("word").alias("kind")).distinct()
        .withColumn("surrogate", F.regexp_replace("entity", f"(?:{endings})$", ""))).checkpoint()
    done, open_, attempt = None, real, 0
    while attempt == 0 or not open_.isEmpty():
        drawn = open_.withColumn("surrogate", _candidate(F.col("entity"), F.col("kind"), key, attempt))
        free = drawn.join(real.select("surrogate"), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        won = free.groupBy("surrogate").agg(F.min(F.struct("entity", "kind")).alias("of")).select("of.*", "surrogate")
        done = (won if done is None else done.unionByName(won)).checkpoint()
        open_ = real.join(done, ["entity", "kind"], "left_anti").checkpoint()
        attempt += 1
    stems = done.where("kind = 'word'").select(F.col("entity").alias("_word"), F.col("surrogate").alias("stem"))
    names = words.join(stems, F.lower("word") == F.col("_word")).groupBy("entity", "kind", "female") \
        .agg(F.sort_array(F.collect_list(F.struct("at", _made_up(F.col("word"), F.col("stem"), F.col("female")).alias("new")))).alias("new"))
    title = F.regexp_extract("entity", f"^{_TITLE}", 0)
    return done.where("kind != 'word'").select("entity", "kind", F.lit(False).alias("female"), "surrogate").unionByName(
        names.select("entity", "kind", "female", F.concat(title, _filled(rest, _WORD, F.col("new.new"))).alias("surrogate")))


def _mentions(names: Column) -> Column:
    """The form of all mentions of a document's evident names; null if there are none."""
    words = F.regexp_extract_all(F.array_join(F.transform(names, lambda name: F.regexp_replace(name, f"^{_TITLE}", "")), "\n"), F.lit(_FULL_WORD), F.lit(0))
    spelt = F.array_distinct(F.flatten(F.transform(words, lambda word: F.array(word, F.initcap(word), F.upper(word)))))

    def one_of(words: Column) -> Column:
        return F.concat(F.lit(_BEFORE + "(?:"), F.array_join(words, "|"), F.lit(f"){_ALONE}"))
    known, more = one_of(spelt), F.lit("[ -]")
    # Without everyday words there may be none left; "(?!)" fits nowhere.
    telling = one_of(F.concat(F.array(F.lit("(?!)")), F.filter(spelt, lambda word: ~F.lower(word).isin(EVERYDAY))))
    start = F.concat(F.lit(f"{_START}(?:{_TITLE}"), known, F.lit("|"), known, F.lit("(?="), more, known, F.lit(")|"), telling, F.lit(")"))
    return F.when(F.size(names) > 0, F.concat(start, F.lit("(?:"), more, known, F.lit(r")*(?: \p{Lu}\.)?")))


def _is_female(name: Column, names: Column) -> Column:
    """Whether a name's title tells a woman; without one, that of the first other name with its first word, else whether that is a woman's."""
    gendered = f"^{_titles('f', 'm')}"
    first = F.regexp_extract(F.regexp_replace(name, f"^{_TITLE}", ""), _FULL_WORD, 0)
    same_person = F.get(F.filter(names, lambda other: other.rlike(gendered) & F.array_contains(F.split(F.lower(other), "[ -]"), F.lower(first))), F.lit(0))
    return F.coalesce(F.when(name.rlike(gendered), name).otherwise(same_person).rlike(f"^{_titles('f')}"), F.initcap(first).isin(GIVEN_NAMES["f"]), F.lit(False))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Add ``safe_text``, the text with surrogates in place of entities, and ``n_entities``.

    The whole text is searched. Null text stays null and has no entities. Repeated rows
    each get their result. Keep ``key`` secret: with it, guesses could be confirmed.
    """
    documents = documents.drop("safe_text", "n_entities")
    checkpoint_root(documents.sparkSession)

    def form(names: str) -> Column:
        return F.when(F.col(names).isNull(), ENTITY).otherwise(F.concat(F.lit(ENTITY + "|"), names))
    evident = F.array_distinct(F.regexp_extract_all("text", F.lit(_EVIDENT), F.lit(0)))
    found = documents.select(F.col("doc_id").alias("_id"), "text", evident.alias("_evident")).withColumn("_names", _mentions(F.col("_evident"))) \
        .select("_id", F.xxhash64("text").alias("_key"), "_evident", "_names",
                F.when(F.col("_names").isNotNull() | F.col("text").rlike(_HINT), F.regexp_extract_all("text", form("_names"), F.lit(0))).alias("_hits")) \
        .where(F.size("_hits") > 0).distinct().select("_id", "_key", "_evident", "_names", F.posexplode("_hits").alias("at", "entity"))
    is_name = F.coalesce(F.rlike("entity", F.concat(F.lit("^(?:"), "_names", F.lit(")$"))), F.lit(False))
    found = found.withColumn("kind", F.when(is_name, "name").otherwise(_kind(F.col("entity")))) \
        .withColumn("female", (F.col("kind") == "name") & _is_female(F.col("entity"), F.col("_evident"))).drop("_evident").checkpoint()
    replaced = found.join(surrogate_table(found, key), ["entity", "kind", "female"]).groupBy("_id", "_key") \
        .agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("_new"), F.first("_names").alias("_names"))
    rebuilt = _filled(F.col("text"), form("_names"), F.col("_new.surrogate"))
    return documents.join(replaced, same(F.col("doc_id"), F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left") \
        .select(*documents.columns, F.when(F.col("_new").isNull(), F.col("text")).otherwise(rebuilt).alias("safe_text"),
                F.coalesce(F.size("_new"), F.lit(0)).cast("long").alias("n_entities"))
