"""Person and street name reference data for PII detection and surrogate generation."""

from typing import NamedTuple

FEMALE, MALE = "female", "male"


class Script(NamedTuple):
    """A writing system's alphabet, with its common given names and name suffixes by gender."""

    consonants: str
    vowels: str
    given_names: dict[str, str]
    given_endings: dict[str, str]
    surname_endings: tuple[str, ...]


# Keyed by the first word of a letter's Unicode name. Only gender-specific surname suffixes are
# listed, longest first.
SCRIPTS = {
    "LATIN": Script(
        "bdfghklmnprstvz",
        "aeiou",
        {
            FEMALE: "alice amanda amelia angela anna barbara camille carmen carol catherine "
            "charlotte chloé claire claudia elena elizabeth emily emma fatima françoise greta "
            "hannah helen ingrid isabel isabelle jane jennifer jessica julia karen katharina laura "
            "linda lisa lucía margaret maria marie maría mary michelle monika nancy nathalie "
            "olivia patricia petra priya rachel sabine sandra sarah sofia sophie susan ursula",
            MALE: "ahmed alejandro andreas andrew anthony antonio bob brian carlos charles "
            "christopher daniel david diego edward françois george hans henry jacques james javier "
            "john jorge joseph josé juan jürgen kevin klaus louis luis manuel matthew michael "
            "miguel mohammed nicolas oliver pablo paul pedro peter philippe pierre rahul richard "
            "robert stefan steven thomas william wolfgang",
        },
        {FEMALE: "ina", MALE: "on"},
        ("ska", "ski", "ova", "ov"),
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {
            FEMALE: "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        {FEMALE: "ина", MALE: "ий"},
        ("ская", "ский", "ова", "ева", "ина", "ов", "ев", "ин"),
    ),
    "GREEK": Script(
        "βγδκλμνπρτφχ",
        "αειου",
        {
            FEMALE: "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
            MALE: "γεώργιος γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης",
        },
        {FEMALE: "ία", MALE: "ος"},
        ("ος", "ης", "ας", "ου"),
    ),
}

# Honorifics, mapped to the gender they imply.
TITLES = {
    "Mr": MALE,
    "Mrs": FEMALE,
    "Ms": FEMALE,
    "Miss": FEMALE,
    "Dr": None,
    "Prof": None,
    "Herr": MALE,
    "Frau": FEMALE,
    "Monsieur": MALE,
    "Madame": FEMALE,
    "Mme": FEMALE,
    "Señor": MALE,
    "Señora": FEMALE,
    "Sr": MALE,
    "Sra": FEMALE,
    "Господин": MALE,
    "Госпожа": FEMALE,
    "Κύριος": MALE,
    "Κυρία": FEMALE,
}

# Self-introduction phrases, in lowercase.
INTRODUCTIONS = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

# Street types that follow, compound with or precede the name. Particles link the type to the name.
STREET_SUFFIXES = ("avenue", "boulevard", "drive", "lane", "road", "street", "terrace")
STREET_COMPOUND_SUFFIXES = ("allee", "gasse", "platz", "strasse", "straße", "weg")
STREET_PREFIXES = (
    "avenida",
    "avenue",
    "boulevard",
    "calle",
    "chemin",
    "paseo",
    "plaza",
    "rue",
)
STREET_PARTICLES = ("de", "del", "des", "du", "la", "las", "los")

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}
