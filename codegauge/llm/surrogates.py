"""Replace personal data and secrets by invented values of the same kind.

Every kind of value is permuted within its own format under a key: digits stay
digits, vowels vowels, and a given name becomes another of the same gender and
script.  A permutation never sends two values to one, so different people stay
different and one person stays one, in all texts and without a shared table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from codegauge.llm.texts import text_slices

#: Common given names by gender and script; a name is replaced within its list.
GIVEN_NAMES = [
    "Abigail Adele Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alina Alison Amanda Amelia Amina Amy Ana Andrea Angela "
    "Angelina Anika Anita Anja Anke Anna Anne Annette Annika Antonia Ariana Astrid Audrey Ayesha Barbara Beata Beatrice Beatriz Berta "
    "Bettina Birgit Brenda Brigitte Britta Camila Camille Carla Carmen Carol Carolina Caroline Catherine Cecilia Chantal Charlotte Chiara "
    "Chloe Christina Christine Cindy Claire Clara Claudia Consuelo Cristina Cynthia Dagmar Daniela Deborah Debra Denise Diana Diane Dolores "
    "Donna Doris Dorothy Edith Eileen Eleanor Elena Elif Elisa Elisabeth Elise Elizabeth Ella Ellen Elsa Emily Emma Erika Esther Eva Evelyn "
    "Fatima Fatma Fiona Francesca Franziska Frieda Gabriela Gabriele Gertrud Giulia Gloria Greta Gudrun Hannah Heather Heidi Heike Helen "
    "Helena Helga Hilda Ines Inge Ingrid Irene Irina Isabel Isabella Jacqueline Jana Jane Janet Janice Jasmin Jean Jennifer Jessica Joan "
    "Joanna Johanna Josephine Joyce Juana Judith Judy Julia Juliane Julie Karen Karin Katarzyna Kate Katharina Katherine Kathleen Katja "
    "Kelly Kerstin Khadija Kimberly Kirsten Kristin Lakshmi Lara Laura Lauren Layla Lea Leila Lena Leonie Leticia Lina Linda Lisa Lorena "
    "Louise Lucia Lucy Luisa Lydia Madeleine Magdalena Maja Malgorzata Manuela Margaret Margarita Maria Mariam Marianne Marie Marina Marion "
    "Marlene Marta Martha Martina Mary Maryam Mathilde Maya Megan Mei Melanie Melissa Mercedes Michelle Miriam Monica Monika Nadia Nadine "
    "Nancy Natalia Natalie Natasha Nicole Nina Noemi Nora Olga Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Regina Renate "
    "Rita Roberta Rosa Rosemary Ruth Sabine Samantha Sandra Sara Sarah Shannon Sharon Shirley Silvia Simone Sofia Sonja Sophia Sophie "
    "Stefanie Stella Stephanie Susan Susanne Svetlana Sylvia Tamara Tanja Tatiana Teresa Theresa Tina Ulrike Ursula Ute Valentina Valeria "
    "Vanessa Vera Veronica Victoria Wendy Ximena Yasmin Yolanda Yuki Yvonne Zainab Zeynep Zoe Zofia".split(),
    "Aaron Abdul Abdullah Abraham Adam Adrian Ahmad Ahmed Alan Albert Alberto Alejandro Alessandro Alexander Alexandre Alfred Ali Allan "
    "Alvaro Amir Anders Andre Andreas Andrew Andrzej Angelo Anthony Anton Antonio Armin Arnold Arthur Arturo Axel Benjamin Bernard Bernd "
    "Bjorn Bogdan Boris Brandon Brian Bruce Bruno Bryan Carl Carlos Charles Christian Christoph Christopher Claude Claudio Craig Daniel "
    "Darren David Dennis Derek Diego Dieter Dietmar Dirk Dmitri Dominik Donald Douglas Dylan Edgar Eduardo Edward Edwin Elias Emil Emmanuel "
    "Enrique Eric Erich Erik Ernesto Ernst Ethan Eugene Fabian Federico Felipe Felix Ferdinand Fernando Francesco Francis Francisco Francois "
    "Frank Franz Fred Frederick Friedrich Fritz Gabriel Gary Geoffrey Georg George Gerald Gerard Gerhard Gilbert Giorgio Giovanni Giuseppe "
    "Gordon Gregory Guido Guillaume Guillermo Gunter Gustav Hamza Hans Harald Harold Harry Hassan Hector Heinrich Heinz Helmut Henrik Henry "
    "Herbert Hermann Hiroshi Holger Horst Howard Hugo Hussein Ian Ibrahim Igor Ivan Jack Jacob Jacques Jaime Jakob Jakub James Jan Jason "
    "Javier Jeffrey Jens Jeremy Jerome Jesus Joachim Joao Joel Johann Johannes John Johnny Jonas Jonathan Jorge Jose Josef Joseph Joshua "
    "Juan Juergen Julian Julien Julio Julius Justin Kai Karl Keith Kenji Kenneth Kevin Khalid Klaus Konrad Konstantin Krzysztof Kurt Kyle "
    "Lars Laurent Lawrence Leo Leon Leonard Leonardo Lorenzo Louis Luca Lucas Luigi Luis Lukas Magnus Mahmoud Manfred Manuel Marcel Marcin "
    "Marco Marcus Mario Markus Martin Mateusz Matteo Matthew Matthias Maurice Max Maximilian Mehmet Michael Michal Michel Miguel Mikhail "
    "Mohamed Mohammad Mohammed Moritz Muhammad Mustafa Nathan Nicholas Nicolas Niels Nikolai Nikolaus Nils Norbert Olaf Oliver Omar Oscar "
    "Oskar Otto Pablo Paolo Patrick Paul Pavel Pedro Peter Philip Philipp Philippe Pierre Piotr Rafael Rainer Rajesh Ralf Ralph Ramon Raul "
    "Raymond Reinhard Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald Rudolf Rudolph Russell Ryan Salvatore Samuel Scott "
    "Sean Sebastian Sergei Sergio Siegfried Simon Stanislaw Stefan Stephen Steven Stuart Sven Takashi Terry Theodor Theodore Thomas Thorsten "
    "Tim Timothy Tobias Tom Tomasz Tyler Udo Ulrich Uwe Victor Viktor Vincent Vladimir Walter Werner Wilhelm William Wolfgang Xavier Yusuf "
    "Zachary".split(),
    "Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Екатерина Елена Елизавета Зинаида Ирина Ксения Лариса "
    "Лидия Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Юлия Яна".split(),
    "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Вячеслав Геннадий Георгий "
    "Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Семён Сергей "
    "Станислав Фёдор Юрий Яков".split(),
    "Άννα Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ευαγγελία Κατερίνα Μαρία Σοφία Χριστίνα".split(),
    "Αθανάσιος Αλέξανδρος Ανδρέας Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Κώστας Νίκος Παναγιώτης Χρήστος".split(),
]
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Señor Señora Sr Sra".split()
#: Letters that may replace each other, by script: vowels and consonants.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]

_ALPHABET = {c: letters for letters in [*LETTERS, "0123456789"] for c in letters}
_UPPER_WORD = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
#: A surname may have an initial or small words before it, and be composed.
_SURNAME = (r"(?:[^\W\d_a-zа-яα-ω]\.[ ]?)*(?:(?:van|von|der|den|de|del|della|di|da|dos|la|le|bin|ibn|al|el|zu|zur)[ ]){0,3}"
            rf"(?:[^\W\d_a-zа-яα-ω]['’])?{_UPPER_WORD}(?:-{_UPPER_WORD})*")
_NAMES = {name for names in GIVEN_NAMES for name in names}
_GIVEN = "|".join(f"{first}(?:{'|'.join(sorted((n[1:] for n in _NAMES if n[0] == first), reverse=True))})" for first in sorted({n[0] for n in _NAMES}))
#: Words that may follow a name in upper case; elsewhere in the text they are no mention of it.
_NO_NAMES = set("A After All Also An And As At Be Because Before But By For From Had Has Have He Her His How I If In Is It Its Jr Me My No Not Of On Or Our She So "
                "That The Their Then There They This To Was We Were What When Where Who Why Will With You Your Der Die Das Und Ein Eine Er Sie Es Ist In Im Am Mit "
                "Von Zu Le La Les Un Une Et Il Elle Est De Du En El Los Las Y Es И В На Он Она Не Что".split())
#: Names of secrets may stand inside longer labels: db_password_1, clientSecretKey; but not in secretary or tokenizer.
_LABEL = r"(?:password|passwd|pwd|token(?!i[sz])|secret(?!ar|ion|iv)|api[_-]?key)"

FOUND = re.compile(rf"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<secret>(?=[PpTtSsAa])(?i:{_LABEL}(?:(?!{_LABEL})[\w-])*+["']?\s*[:=]\s*["']?)[^\s"']{{6,}} | \b(?:AKIA|ASIA)[A-Z0-9]{{16}}\b | \b(?:ghp_|sk-)[A-Za-z0-9]{{20,}}\b)
  | (?P<address>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))
  | (?P<iban>\b[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
  | (?P<card>(?<![\d-])\d(?:[ -]?\d){{12,18}}(?![\d-]))
  | (?P<ssn>(?<![\d-])\d{{3}}-\d{{2}}-\d{{4}}(?![\d-]))
  | (?P<phone>(?:(?<![\w+])\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|(?<![\w.-])\d{{3}}[ .-])\d{{3}}[ .-]\d{{3,4}}(?![\w-]) | (?<![\w+])\+\d{{1,3}}(?:[ .-]?\d){{7,12}}(?![\w-]))
  | (?P<person>\b(?=[^\W\d_a-zа-яα-ω])(?:(?:{"|".join(TITLES)})\b\.?[ ]+{_SURNAME}(?:[ ]{_SURNAME})?|(?:{_GIVEN})(?:-{_UPPER_WORD})?[ ](?:(?:{_GIVEN})[ ])?{_SURNAME}))
""", re.X)
#: What a text must hold before it is searched at all.
HINT = re.compile(rf"[@\d]|(?i:password|passwd|pwd|token|secret|key)|\b(?=[^\W\d_a-zа-яα-ω])(?:{'|'.join(TITLES)}|{_GIVEN})\b")
_MENTION = re.compile(rf"(?<![^\W\d_]){_UPPER_WORD}")

KINDS = list(FOUND.groupindex)
REPLACED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("found", T.MapType(T.StringType(), T.LongType()))])


class Surrogates:
    """Keyed replacements; the same key gives the same ones in every task and run."""

    def __init__(self, key: str) -> None:
        self.key = hashlib.sha256(key.encode()).digest()
        orders = [sorted(names, key=lambda n: self._number("name", n)) for names in GIVEN_NAMES]
        self.given_names = {name: new for names in orders for name, new in zip(names, names[1:] + names[:1])}

    def _number(self, *parts: object) -> int:
        return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=self.key, digest_size=16).digest(), "big")

    def _permuted(self, kind: str, value: str) -> str:
        """Exchange each character within its alphabet, one to one for all values of a form; other characters stay."""
        at = [i for i, c in enumerate(value) if c.lower() in _ALPHABET]
        if not at:
            return value
        alphabets = [_ALPHABET[value[i].lower()] for i in at]
        digits = [a.index(value[i].lower()) for a, i in zip(alphabets, at)]
        form = kind, "".join(a[0] for a in alphabets), [c for i, c in enumerate(value.lower()) if i not in set(at)] if kind == "email" else ""
        half = len(at) // 2
        for step in range(8):
            fixed, changed = (range(half), range(half, len(at))) if step % 2 == 0 else (range(half, len(at)), range(half))
            number = self._number(form, step, [digits[i] for i in fixed])
            for i in changed:
                number, shift = divmod(number, len(alphabets[i])) if number else (self._number(form, step, i), 0)
                digits[i] = (digits[i] + shift) % len(alphabets[i])
        out = list(value)
        for i, a, d in zip(at, alphabets, digits):
            out[i] = a[d].upper() if value[i] != value[i].lower() else a[d]
        return "".join(out)

    def _digits(self, kind: str, value: str, keep: int = 0, valid: Callable[[str], bool] = lambda d: True) -> str:
        """Permute the digits after the first ``keep``; walk on until the result is valid and not the value itself."""
        digits = re.sub(r"\D", "", value)
        new = digits
        for _ in range(1000):
            new = digits[:keep] + self._permuted(kind, new[keep:])
            if valid(new) and new != digits:
                break
        rest = iter(new)
        return re.sub(r"\d", lambda _: next(rest), value)

    def _name(self, word: str) -> str:
        """Another given name of the list, or a permuted surname that is no given name."""
        if word in self.given_names:
            return self.given_names[word]
        new = self._permuted("surname", word)
        while new in _NAMES or new == word and len(word) > 1 and any(c.lower() in _ALPHABET for c in word[1:]):
            new = self._permuted("surname", new)
            if new == word:
                break
        return new

    def replace(self, kind: str, value: str) -> str:
        if kind == "address":
            number = int.from_bytes(bytes(map(int, value.split("."))), "big")
            low, high = number & 0xFFFF, number >> 16
            for step in range(6):
                low, high = high, low ^ (self._number("address", step, high) & 0xFFFF)
            return ".".join(map(str, ((high << 16) | low).to_bytes(4, "big")))
        if kind == "card":
            digits = re.sub(r"\D", "", value)
            return self._digits(kind, value, 1, _luhn if _luhn(digits) else lambda d: not _luhn(d))
        if kind == "phone":
            return self._digits(kind, value, max(0, len(re.sub(r"\D", "", value)) - 10))
        if kind == "ssn":
            return self._digits(kind, value)
        if kind == "email":
            name, _, host = value.rpartition("@")
            site, dot, top = host.rpartition(".")
            return f"{self._permuted(kind, name)}@{self._permuted('host', site)}{dot}{top}"
        if kind == "person":
            return re.sub(r"[^\W\d_]+", lambda m: m[0] if m[0] in TITLES or m[0].islower() else self._name(m[0]), value)
        if kind == "secret":
            label = re.match(rf"(?:(?i:{_LABEL})[\w-]*[\"']?\s*[:=]\s*[\"']?)|AKIA|ASIA|ghp_|sk-", value)
            return label[0] + self._permuted(kind, value[label.end():])
        return value[:2] + self._permuted(kind, value[2:])

    def rewrite(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with surrogates, and how many values of each kind were replaced.

        Each part of a person's name is replaced wherever the text has it, also
        alone, in capitals or with an s behind it.
        """
        found: dict[str, int] = {}
        if not HINT.search(text):
            return text, found
        between, new, names, at = [], [], {}, 0
        for m in FOUND.finditer(text):
            kind = m.lastgroup
            found[kind] = found.get(kind, 0) + 1
            between.append(text[at:m.start()])
            new.append(self.replace(kind, m[0]))
            at = m.end()
            if kind == "person":
                for word in _MENTION.findall(m[0]):
                    if word not in TITLES and word not in _NO_NAMES:
                        names[word] = self._name(word)
                        names.setdefault(word.upper(), names[word].upper())
        between.append(text[at:])

        def mention(m: re.Match) -> str:
            word, s = (m[0], "") if m[0] in names or m[0][-1] not in "sS" else (m[0][:-1], m[0][-1])
            if word not in names:
                return m[0]
            found["person"] += 1
            return names[word] + s

        if names:
            between = [_MENTION.sub(mention, part) for part in between]
        return "".join(part for pair in zip(between, [*new, ""]) for part in pair), found


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, found) of every row of ``docs`` (doc_id, text).

    found counts the replaced values by kind.  Texts without any are returned as
    they came; null stays null.  Whoever holds ``key`` could undo replacements,
    so keep it as secret as the texts.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            for part in text_slices(batch, "text"):
                done = [(None, {}) if t is None else surrogates.rewrite(t) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([t for t, _ in done], pa.string()),
                     pa.array([list(f.items()) for _, f in done], pa.map_(pa.string(), pa.int64()))], names=REPLACED.names)

    return docs.select("doc_id", "text").mapInArrow(run, REPLACED)


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced.

    The key comes from the setting spark.codegauge.surrogateKey; without one, a
    published key serves, which suits trials only.
    """
    key = spark.conf.get("spark.codegauge.surrogateKey", "trial")
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
