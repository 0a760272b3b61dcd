"""Literal code tables of the card catalogue.

The identifiers and their categories are the values the catalogue API uses and
must stay exactly as written; the descriptions are our own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 29 card types and their category (25 monster types, then spell, trap, token, skill).
CARD_TYPES = [
    ("Normal Monster", "Monster"),
    ("Effect Monster", "Monster"),
    ("Flip Effect Monster", "Monster"),
    ("Flip Tuner Effect Monster", "Monster"),
    ("Gemini Monster", "Monster"),
    ("Normal Tuner Monster", "Monster"),
    ("Pendulum Effect Monster", "Monster"),
    ("Pendulum Effect Ritual Monster", "Monster"),
    ("Pendulum Flip Effect Monster", "Monster"),
    ("Pendulum Normal Monster", "Monster"),
    ("Pendulum Tuner Effect Monster", "Monster"),
    ("Ritual Effect Monster", "Monster"),
    ("Ritual Monster", "Monster"),
    ("Spirit Monster", "Monster"),
    ("Toon Monster", "Monster"),
    ("Tuner Monster", "Monster"),
    ("Union Effect Monster", "Monster"),
    ("Fusion Monster", "Monster"),
    ("Link Monster", "Monster"),
    ("Pendulum Effect Fusion Monster", "Monster"),
    ("Synchro Monster", "Monster"),
    ("Synchro Pendulum Effect Monster", "Monster"),
    ("Synchro Tuner Monster", "Monster"),
    ("XYZ Monster", "Monster"),
    ("XYZ Pendulum Effect Monster", "Monster"),
    ("Spell Card", "Spell"),
    ("Trap Card", "Trap"),
    ("Token", "Token"),
    ("Skill Card", "Skill"),
]

# The 87 races and the kind of card each applies to: 27 monster races, 6 spell
# kinds, 1 trap kind and 53 Speed Duel characters of skill cards (the API cuts
# character names at 13 characters).
MONSTER_RACES = [
    "Aqua", "Beast", "Beast-Warrior", "Creator-God", "Creator God", "Cyberse", "Dinosaur",
    "Divine-Beast", "Dragon", "Fairy", "Fiend", "Fish", "Illusion", "Insect", "Machine",
    "Plant", "Psychic", "Pyro", "Reptile", "Rock", "Sea Serpent", "Spellcaster", "Thunder",
    "Warrior", "Winged Beast", "Wyrm", "Zombie",
]
SPELL_RACES = ["Normal", "Field", "Equip", "Continuous", "Quick-Play", "Ritual"]
TRAP_RACES = ["Counter"]
SKILL_RACES = [
    "Abidos the Th", "Adrian Gecko", "Alexis Rhodes", "Amnael", "Andrew", "Arkana",
    "Aster Phoenix", "Axel Brodie", "Bastion Misaw", "Bonz", "Camula", "Chazz Princet",
    "Christine", "Chumley Huffi", "David", "Don Zaloog", "Dr. Vellian C", "Emma",
    "Espa Roba", "Ishizu", "Ishizu Ishtar", "Jaden Yuki", "Jesse Anderso", "Joey",
    "Joey Wheeler", "Kagemaru", "Kaiba", "Keith", "Lumis Umbra", "Lumis and Umb", "Mai",
    "Mai Valentine", "Mako", "Nightshroud", "Odion", "Paradox Broth", "Pegasus", "Rex",
    "Seto Kaiba", "Syrus Truesda", "Tania", "Tea Gardner", "The Supreme K",
    "Thelonious Vi", "Titan", "Tyranno Hassl", "Weevil", "Yami Bakura", "Yami Marik",
    "Yami Yugi", "Yubel", "Yugi", "Zane Truesdal",
]

# The seven monster attributes.
ATTRIBUTES = ["DARK", "EARTH", "FIRE", "LIGHT", "WATER", "WIND", "DIVINE"]

# Ban-list statuses and the copies of a card each allows in a deck.
BAN_STATUSES = [("Forbidden", 0), ("Limited", 1), ("Semi-Limited", 2), ("Unlimited", 3)]

_CATEGORY_TEXT = {
    "Monster": "monster card type",
    "Spell": "spell card",
    "Trap": "trap card",
    "Token": "token created by another card's effect",
    "Skill": "skill card of the Speed Duel format",
}
_BAN_TEXT = {
    "Forbidden": "no copy allowed in a deck",
    "Limited": "one copy allowed in a deck",
    "Semi-Limited": "two copies allowed in a deck",
    "Unlimited": "up to three copies allowed in a deck",
}


def card_types(spark: SparkSession) -> DataFrame:
    rows = [(t, f"{t}: {_CATEGORY_TEXT[c]}", c) for t, c in CARD_TYPES]
    schema = "card_type_id string, descripcion string, categoria string"
    return spark.createDataFrame(rows, schema)


def races(spark: SparkSession) -> DataFrame:
    rows = (
        [(r, f"{r} monsters", "Monster") for r in MONSTER_RACES]
        + [(r, f"{r} spell", "Spell") for r in SPELL_RACES]
        + [(r, f"{r} trap", "Trap") for r in TRAP_RACES]
        + [(r, f"Speed Duel character {r}", "Skill") for r in SKILL_RACES]
    )
    return spark.createDataFrame(rows, "race_id string, descripcion string, aplica_a string")


def attributes(spark: SparkSession) -> DataFrame:
    rows = [(a, f"{a.capitalize()} attribute") for a in ATTRIBUTES]
    return spark.createDataFrame(rows, "attribute_id string, descripcion string")


def ban_statuses(spark: SparkSession) -> DataFrame:
    rows = [(s, _BAN_TEXT[s], n) for s, n in BAN_STATUSES]
    schema = T.StructType([
        T.StructField("ban_status_id", T.StringType()),
        T.StructField("descripcion", T.StringType()),
        T.StructField("copias_permitidas", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def static_lookup(spark: SparkSession, name: str) -> DataFrame:
    """One of the four literal lookups by table name."""
    builders = {
        "ref_card_types": card_types,
        "ref_races": races,
        "ref_attributes": attributes,
        "ref_ban_status": ban_statuses,
    }
    return builders[name](spark)
