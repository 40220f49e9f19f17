"""Detect person names using their context and a lexicon learned from data.

Names are an open class, so a run of capitalised words is treated as a name unless there is evidence against it: its
words appear in lower case in the corpus, they are spelled more like common words than like known names, or the context
indicates a non-person entity. In all-caps text and uncased scripts, a title or a known name is required.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.frames import MAX_BROADCAST_KEYS, Stored, select_texts
from patentloom.operators.joins import skew_join

# Common given names by script and gender. They seed the lexicon and serve as surrogates.
GIVEN_NAMES = {
    (
        "LATIN",
        "female_name",
    ): "alice anna carmen claire elizabeth emma hannah isabel jane jennifer julia laura linda "
    "lucía maria marie mary monika nathalie olivia sabine sarah sophie susan",
    (
        "LATIN",
        "male_name",
    ): "andreas antonio carlos daniel david françois hans james javier john josé juan klaus "
    "michael nicolas paul peter philippe pierre richard robert stefan thomas william",
    (
        "CYRILLIC",
        "female_name",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "CYRILLIC",
        "male_name",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    ("GREEK", "female_name"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία",
    (
        "GREEK",
        "male_name",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
    ("ARABIC", "female_name"): "خديجة زينب سارة عائشة فاطمة ليلى مريم",
    ("ARABIC", "male_name"): "أحمد إبراهيم خالد محمد محمود مصطفى يوسف",
}
# Titles, keyed by the kind of given name they imply.
_TITLES = {
    "female_name": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta السيدة الدكتورة श्रीमती",
    "male_name": "Herr Herrn Monsieur Mr Señor Sr السيد الدكتور श्री",
    "given_name": "Dr Prof",
}
# Names that are also common words, plus words that are common in any corpus: sentence openers and days of the week.
_COMMON_WORD_NAMES = frozenset(
    "bill black brown cook green hill hope king long mark may rose white will young".split()
)
_COMMON_WORDS = _COMMON_WORD_NAMES.union(
    "after also an and as ask at before but by call contact dear for from he hello her hi his how if in is it later my "
    "no not of on or our please see she so thanks that the then there they this to today we what when while who why "
    "with yesterday you your monday tuesday wednesday thursday friday saturday sunday".split()
)
# Articles, and nouns that mark a run of capitalised words as a non-person entity.
_ARTICLES = "a an das der die el la le les the"
_NON_PERSON_NOUNS = frozenset(
    "act agency airport association avenue bank center centre city college committee company corp corporation council "
    "county court department foundation gmbh group hospital inc institute island kingdom lake licence license ltd "
    "ministry museum new north office republic river road school society south states street union university".split()
)
_PARTICLES = r"(?:van|von|de|del|di|da|bin|ibn|بن|بنت|عبد) (?:der |den |la )?|[ae]l-"
# Frequent Chinese and Korean surnames, and the phrases that precede or follow a name.
_EAST_ASIAN_SURNAMES = (
    "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫朱胡郭何林罗羅郑鄭김이박최정"
)
_INTRODUCTIONS = "我叫|名叫|名字是|姓名[:：]?|联系人[:：]?"
_HONORIFICS = "先生|女士|小姐|博士|教授|老师|医生| ?씨| ?님"
_MAX_NAME_WORDS = 5
# Spelling is decisive only beyond this absolute log odds per letter, since the known names never cover all origins.
_LOG_ODDS_THRESHOLD = 1.0

NAME_KINDS = (*_TITLES, "surname")
_KIND_BY_NAME = {
    name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names.split()
}
_KIND_BY_TITLE = {
    title: kind for kind, titles in _TITLES.items() for title in titles.split()
}
_TITLE = "|".join(_KIND_BY_TITLE)
_LETTERS = r"[\p{L}\p{M}]+"
_CAPITALISED = rf"(?!(?:{_TITLE})\b)\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{LC}}\p{{M}}]++(?:-\p{{Lu}}{_LETTERS})*+(?![\d_])"
_UNCASED = r"\p{Lo}[\p{Lo}\p{M}]+"
_UNCASED_TITLE, _UNCASED_GIVEN = (
    "|".join(word for word in known if word.lower() == word.upper())
    for known in (_KIND_BY_TITLE, _KIND_BY_NAME)
)
_CAPITALISED_RUN = regex.compile(
    rf"(?=\p{{Lu}})\b(?:(?P<title>{_TITLE})\.? )*(?(title)(?:\p{{Lu}}\. ?)*(?:{_PARTICLES})?)(?P<word>{_CAPITALISED})"
    rf"(?(title)|(?= (?:{_PARTICLES})?\p{{Lu}}))(?: (?:\p{{Lu}}\. ?)*(?:{_PARTICLES})?(?P<word>{_CAPITALISED}))*"
)
_UNCASED_RUN = regex.compile(
    rf"\b(?:(?P<title>{_UNCASED_TITLE}) (?P<word>{_UNCASED})|(?P<word>{_UNCASED_GIVEN}))\b"
    rf"(?: (?:{_PARTICLES})?(?P<word>{_UNCASED_GIVEN})\b)*(?: (?:{_PARTICLES})?(?P<word>{_UNCASED}))?"
)
_SYLLABLE = r"[\p{Han}\p{Hangul}]"
_UNSPACED_NAME = rf"[{_EAST_ASIAN_SURNAMES}](?:(?!{_HONORIFICS}){_SYLLABLE})"
_UNSPACED = regex.compile(
    rf"{_UNSPACED_NAME}{{0,2}}(?={_HONORIFICS})|(?<={_INTRODUCTIONS}){_UNSPACED_NAME}{{1,2}}"
    rf"|(?<!\p{{Lo}})(?=\p{{Han}}){_UNSPACED_NAME}{{1,2}}(?!\p{{Lo}})"
)
_ANY_UNCASED = regex.compile(r"\p{Lo}")
_LONE_WORD = regex.compile(rf"\b(?:{_CAPITALISED}|{_UNCASED})")
_AFTER_ARTICLE = regex.compile(rf"(?i)(?<=\b(?:{_ARTICLES.replace(' ', '|')}) )")
_INSIDE_SENTENCE = regex.compile(r"(?<=[\p{L}\p{N},;] )")
_TRIGRAMS = "explode(transform(sequence(1, length(word)), at -> substr(concat(' ', word, ' '), at, 3))) AS trigram"

# Matches every text that contains a name. The pattern is simple enough for any regular expression engine.
NAME_PREFILTER_PATTERN = (
    rf"\p{{Lu}}[\pL\pM]+ (?:{_PARTICLES})?\p{{Lu}}|(?:{_TITLE})\.? |\p{{Lo}}"
)


class Lexicon(NamedTuple):
    """Known ``given`` names, ``surnames`` and common (``ordinary``) words in lower case; see :func:`fit_lexicon`.

    ``spelling`` maps each character trigram to its log odds of occurring in a name rather than in a common word.
    """

    given: frozenset[str] = frozenset(_KIND_BY_NAME)
    surnames: frozenset[str] = _COMMON_WORD_NAMES
    ordinary: frozenset[str] = _COMMON_WORDS
    spelling: Mapping[str, float] = {}

    def odds(self, *words: str) -> float:
        """Return the log odds per letter: positive if the words resemble names, negative if common words."""
        trigrams = [f" {word} "[i : i + 3] for word in words for i in range(len(word))]
        return sum(self.spelling.get(trigram, 0) for trigram in trigrams) / len(
            trigrams
        )

    def opens_name(
        self, first_word: str, second_word: str, inside_sentence: bool
    ) -> bool:
        """Return whether two capitalised words start a name."""
        has_all_caps = first_word.isupper() or second_word.isupper()
        first = first_word.lower()
        second = second_word.lower()
        if first == second:
            return False
        if first in self.ordinary:
            return (
                first in self.given
                and second not in self.ordinary
                and self._fits(second)
                and not has_all_caps
            )
        if first in self.given:
            return not has_all_caps or (
                second not in self.ordinary
                and (first in _KIND_BY_NAME or self._fits(second))
            )
        if second in self.ordinary:
            return (
                not has_all_caps
                and (inside_sentence or second in self.surnames)
                and self._fits(first)
            )
        return not has_all_caps and (
            second in self.surnames or self.odds(first, second) > -_LOG_ODDS_THRESHOLD
        )

    def _fits(self, word: str) -> bool:
        return (
            word in self.surnames
            or word in self.given
            or self.odds(word) > -_LOG_ODDS_THRESHOLD
        )


class NamePart(NamedTuple):
    """One word of a name, spanning character offsets ``start`` to ``end``."""

    start: int
    end: int
    kind: str


def _parts(
    text: str, spans: list[tuple[int, int]], titles: list[str]
) -> Iterator[NamePart]:
    """Label each word of a name with its kind.

    Known given names keep their listed gender. Otherwise the last word is the surname and the rest follow the title.
    """
    default_kind = _KIND_BY_TITLE[titles[0]] if titles else "given_name"
    for start, end in spans:
        kind = "surname" if end == spans[-1][1] else default_kind
        yield NamePart(start, end, _KIND_BY_NAME.get(text[start:end].lower(), kind))


def _find_names_in_run(
    text: str, run: "regex.Match", lexicon: Lexicon
) -> Iterator[NamePart]:
    """Yield the name parts in a capitalised run. A name ends before a non-person noun or an all-caps common word."""
    raw_words = run.captures("word")
    spans = run.spans("word")
    titles = run.captures("title")
    words = [word.lower() for word in raw_words]
    first = 0
    has_non_person_noun = not _NON_PERSON_NOUNS.isdisjoint(words)
    after_article = False
    while titles or first < len(words) - 1:
        start, end = spans[first][0], first + 1
        after_article = after_article or bool(_AFTER_ARTICLE.match(text, start))
        is_non_person = has_non_person_noun or (
            after_article
            and lexicon.odds(*words[first : first + 2]) < _LOG_ODDS_THRESHOLD
        )
        if titles or (
            (not is_non_person or words[first] in lexicon.given)
            and lexicon.opens_name(
                *raw_words[first : first + 2], bool(_INSIDE_SENTENCE.match(text, start))
            )
        ):
            for word in words[end : first + _MAX_NAME_WORDS]:
                if word in _NON_PERSON_NOUNS or (
                    end > first + 1
                    and word in lexicon.ordinary
                    and raw_words[end].isupper()
                ):
                    break
                end += 1
            yield from _parts(text, spans[first:end], titles)
        first, titles = end, []


def _find_uncased_names(text: str) -> Iterator[NamePart]:
    for run in _UNCASED_RUN.finditer(text):
        yield from _parts(text, run.spans("word"), run.captures("title"))
    matches = list(_UNSPACED.finditer(text))
    if full_names := {match[0] for match in matches if len(match[0]) > 1}:
        matches += regex.finditer(r"\L<names>", text, names=full_names)
    for start, end in {match.span() for match in matches}:
        yield NamePart(start, start + 1, "surname")
        if end > start + 1:
            yield NamePart(start + 1, end, "given_name")


def find_names(text: str, lexicon: Lexicon) -> list[NamePart]:
    """Return all name parts and their other mentions in the text. Each word keeps the kind it was first given.

    A standalone common word counts only mid-sentence, where its capitalisation marks it as a name.
    """
    parts = [
        part
        for run in _CAPITALISED_RUN.finditer(text)
        for part in _find_names_in_run(text, run, lexicon)
    ]
    if not text.isascii() and _ANY_UNCASED.search(text):
        parts += _find_uncased_names(text)
    kind_by_word = {
        text[start:end].lower(): kind
        for start, end, kind in sorted(parts, reverse=True)
    }
    spans = {part[:2] for part in parts}
    for match in _LONE_WORD.finditer(text) if parts else ():
        if (word := match[0].lower()) in kind_by_word and (
            word not in lexicon.ordinary
            or (_INSIDE_SENTENCE.match(text, match.start()) and not match[0].isupper())
        ):
            spans.add(match.span())
    return [
        NamePart(start, end, kind_by_word[text[start:end].lower()])
        for start, end in sorted(spans)
    ]


def _deduplicate_texts(texts: DataFrame, duplicate_hashes: Stored) -> DataFrame:
    """Return the distinct texts. Only rows whose ``text_hash`` is in ``duplicate_hashes`` need to be compared."""
    hashes = (
        F.broadcast(duplicate_hashes.rows)
        if duplicate_hashes.count <= MAX_BROADCAST_KEYS
        else duplicate_hashes.rows
    )
    unique_texts, duplicates = (
        skew_join(texts, hashes, "text_hash", how) for how in ("left_anti", "left_semi")
    )
    return unique_texts.union(duplicates.distinct())


def _fit_trigram_log_odds(words: DataFrame, max_trigrams: int) -> dict[str, float]:
    """Fit naive Bayes log odds on the trigrams of distinct words, smoothing both classes with the same small rate."""
    trigrams = words.selectExpr("role != 'ordinary' AS in_name", _TRIGRAMS).groupBy(
        "trigram"
    )
    trigram_counts = trigrams.agg(
        F.count_if("in_name").alias("names"),
        F.count_if(~F.col("in_name")).alias("others"),
    )
    rows = trigram_counts.orderBy(
        F.desc(F.col("names") + F.col("others")), "trigram"
    ).take(max_trigrams)
    name_total = sum(row.names for row in rows)
    other_total = sum(row.others for row in rows)
    if not (name_total and other_total):
        return {}
    smoothing = 1 / min(name_total, other_total)
    return {
        row.trigram: math.log(
            (row.names / name_total + smoothing)
            / (row.others / other_total + smoothing)
        )
        for row in rows
    }


def fit_lexicon(
    docs: DataFrame, people: DataFrame | None = None, *, size: int = 30_000
) -> Lexicon:
    """Learn common words from the full text of all deduplicated documents, and names from all ``people``.

    ``people`` has two columns: given names and surname. A common word is one that appears in lower case as a standalone
    token, not as part of an address. The ``size`` most frequent words of each kind are kept, along with ``size``
    trigrams that generalise to rarer words, so the lexicon takes a few MB. Nulls are ignored.
    """
    standalone_word_pattern = F.lit(
        r"(?<!\S)\p{Ll}[\p{Ll}\p{M}]{1,40}+(?=[.,;:!?]?(?!\S))"
    )
    common_words = F.regexp_extract_all("text", standalone_word_pattern, 0)
    texts = (
        select_texts(docs)
        .select("text", F.xxhash64("text").alias("text_hash"))
        .dropna()
    )
    duplicate_hashes = Stored(
        texts.groupBy("text_hash").count().filter("count > 1").select("text_hash")
    )
    occurrences = _deduplicate_texts(texts, duplicate_hashes).select(
        F.explode(common_words), F.lit("ordinary")
    )
    for role, column in (
        zip(("given", "surnames"), people.columns, strict=True)
        if people is not None
        else ()
    ):
        name_words = F.regexp_extract_all(
            F.lower(people[column]), F.lit(r"[\p{L}\p{M}]{2,40}"), 0
        )
        occurrences = occurrences.union(
            people.select(F.explode(name_words), F.lit(role))
        )
    with duplicate_hashes, Stored(
        occurrences.toDF("word", "role").groupBy("word", "role").count()
    ) as word_counts:
        fields = {"spelling": _fit_trigram_log_odds(word_counts.rows, size)}
        for role in ("given", "surnames", "ordinary"):
            ranked_words = (
                word_counts.rows.filter(F.col("role") == role)
                .orderBy(F.desc("count"), "word")
                .select("word")
            )
            fields[role] = getattr(Lexicon(), role).union(
                row.word for row in ranked_words.take(size)
            )
    return Lexicon(**fields)
