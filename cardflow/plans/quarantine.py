"""Sets aside landing envelopes that cannot be flattened, so that no payload stops a load.

A payload is judged by parsing it once with every value as text and testing the values that
the flat tables read.  Only where that fails is it parsed again to tell the reason.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators.nested import first_element
from cardflow.plans import flat
from cardflow.sources.schemas import CARD_SCHEMA, ENVELOPE_COLUMNS, PRICE_COLUMNS

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}  # standard JSON only
CORRUPT = "_corrupt_record"
NOT_READ = {"formats"}  # in the payload schema, but in no flat table
FIRST_ONLY = ["card_prices", "misc_info"]  # lists of which the flat tables read the first entry
INTEGER, DECIMAL, DATE = r"\A-?[0-9]+\z", r"\A-?[0-9]+(\.[0-9]+)?\z", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CARD_INTEGERS = ["id", "atk", "def", "level", "linkval", "scale"]
MISC_INTEGERS = ["views", "viewsweek", "upvotes", "downvotes", "konami_id", "has_effect"]
MISC_DATES = ["tcg_date", "ocg_date"]


def _only_read(kind: T.DataType, as_text: bool) -> T.DataType:
    """``kind`` without the fields that no flat table reads; with ``as_text``, all values text."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_only_read(kind.elementType, as_text))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _only_read(f.dataType, as_text)) for f in kind if f.name not in NOT_READ])
    return T.StringType() if as_text else kind


def _parsed(payload: Column, data: str | T.DataType) -> Column:
    """The payload with ``data`` of the given type; CORRUPT is set where it does not fit."""
    kind = data.simpleString() if isinstance(data, T.DataType) else data
    return F.from_json(payload, f"data {kind}, {CORRUPT} string", {**STRICT, "columnNameOfCorruptRecord": CORRUPT})


def _misfits(value: Column, pattern: str, kind: str) -> Column:
    """Whether a text is there that is no value of a column of type ``kind``."""
    return value.isNotNull() & ~(value.rlike(pattern) & value.try_cast(kind).isNotNull())


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def _card_misfits(card: Column) -> Column:
    prices, misc = (first_element(card[name]) for name in FIRST_ONLY)
    return _any([
        *[_misfits(card[name], INTEGER, "long") for name in CARD_INTEGERS],
        *[_misfits(misc[name], INTEGER, "long") for name in MISC_INTEGERS],
        *[_misfits(misc[name], DATE, "date") for name in MISC_DATES],
        *[_misfits(prices[name], DECIMAL, "double") for name in PRICE_COLUMNS],
        F.exists(card["card_sets"], lambda s: _misfits(s["set_price"], DECIMAL, "double")),
        F.exists(card["card_images"], lambda i: _misfits(i["id"], INTEGER, "long")),
    ])


def _is_json_object(payload: Column) -> Column:
    # In a list, with a mark after it, text behind the object is noticed too.  The mark is a
    # digest of the payload, which therefore cannot contain it.
    mark = F.md5(payload)
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    is_object = F.ltrim(payload, F.lit(" \t\r\n")).startswith("{")
    return F.coalesce((F.size(listed) == 2) & (F.get(listed, 1) == mark) & is_object, F.lit(False))


def payload_fault(payload: str | Column) -> Column:
    """Why a payload cannot be flattened; null if it can.  The first that applies:

    * ``not_json``: no valid JSON object (a null payload too);
    * ``no_data``: its ``data`` is missing or no list;
    * ``bad_card``: an entry of ``data`` is no object, or has no ``id``;
    * ``bad_value``: a value that a flat table reads does not fit its column.  Numbers may
      be text; an entry of a list of objects that is none counts wherever it stands.

    An empty ``data`` is no fault, nor are missing or null values other than ``id``.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    whole = _parsed(payload, T.ArrayType(_only_read(CARD_SCHEMA, as_text=True)))
    fits = whole[CORRUPT].isNull() & whole["data"].isNotNull()
    lacks_id = lambda card: card.isNull() | card["id"].isNull()
    is_sound = fits & ~F.exists(whole["data"], lambda card: lacks_id(card) | _card_misfits(card))
    as_list, as_cards = _parsed(payload, "array<string>"), _parsed(payload, "array<struct<id: string>>")
    return (
        F.when(~_is_json_object(payload), "not_json")
        .when(F.coalesce(is_sound, F.lit(False)), None)
        .when(as_list["data"].isNull(), "no_data")
        .when(as_cards[CORRUPT].isNotNull() | as_cards["data"].isNull() | F.exists(as_cards["data"], lacks_id), "bad_card")
        .otherwise("bad_value")
    )


def faulty_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every stored envelope with a fault, repeated ones too, and its ``reason``."""
    return envelopes.select(*ENVELOPE_COLUMNS, payload_fault("raw_payload").alias("reason")).where("reason is not null")


def sound_observations(envelopes: DataFrame) -> DataFrame:
    """Card observations, as the flat tables take them, of all envelopes without a fault."""
    sound = envelopes.where(payload_fault("raw_payload").isNull())
    text = _parsed(F.col("raw_payload"), T.ArrayType(_only_read(CARD_SCHEMA, as_text=True)))["data"]
    cards = sound.select(*flat.ENVELOPE_LINEAGE, F.posexplode(text).alias("record_index", "card"))
    card = F.col("card")
    for name in FIRST_ONLY:  # later entries are neither judged nor read
        card = card.withField(name, F.slice(F.col("card")[name], 1, 1))
    return cards.withColumn("card", card.cast(_only_read(CARD_SCHEMA, as_text=False)))


def flat_tables(envelopes: DataFrame, processed_at: datetime, keep) -> dict[str, DataFrame]:
    """The three flat tables of all sound envelopes.  ``keep(name, rows)`` stores a table and
    returns the stored rows; it is called for the parsed observations first."""
    observations = keep("card_observations", sound_observations(envelopes))
    return {
        "flat_cards": keep("flat_cards", flat.flatten_cards(observations, processed_at)),
        "flat_card_sets": keep("flat_card_sets", flat.flatten_card_sets(observations, processed_at)),
        "flat_card_images": keep("flat_card_images", flat.flatten_card_images(observations, processed_at)),
    }
