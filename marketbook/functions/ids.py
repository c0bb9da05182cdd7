"""Binary encoding that halves the size of long IDs to reduce shuffle volume.

The venue's IDs have about 70 decimal or hex digits and account for much of each row. Spark's default shuffle codec only
compresses repeated sequences, so each digit takes a full byte. Packing is lossless: two strings are equal if and only
if their packed forms are equal. Sort order is not preserved.
"""

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign

ID_COLUMNS = ("question_id", "token_id", "market_id", "asset_id")


def pack_id(text: str) -> str:
    """Encode a string as binary.

    Decimal and lowercase hex digits are packed two per byte after a marker digit: 2 for a `0x` prefix, otherwise 1.
    Any other string is stored unchanged after a zero byte.
    """
    packed_digits = f"unhex(replace(concat('1', {text}), '10x', '2'))"
    return rf"IF({text} RLIKE r'^(?:0x)?+[0-9a-f]*+\z', {packed_digits}, concat(X'00', binary({text})))"


def unpack_id(value: str) -> str:
    """Decode a `pack_id` value, accounting for the leading 0 that `unhex` adds to odd-length input."""
    digits = f"lower(hex({value}))"
    return f"""CASE WHEN {value} < X'01' THEN string(substr({value}, 2))
                    WHEN {value} < X'02' THEN substr({digits}, 3)
                    WHEN {value} < X'10' THEN concat('0x', substr({digits}, 3))
                    WHEN {value} < X'20' THEN substr({digits}, 2)
                    ELSE concat('0x', substr({digits}, 2)) END"""


def pack_ids(df: DataFrame) -> DataFrame:
    """Apply `pack_id` to any `ID_COLUMNS` in the DataFrame. Packed IDs remain valid join and grouping keys."""
    return assign(
        df, **{name: pack_id(name) for name in ID_COLUMNS if name in df.columns}
    )


def unpack_ids(df: DataFrame) -> DataFrame:
    """Decode the ID columns encoded by `pack_ids`."""
    return assign(
        df, **{name: unpack_id(name) for name in ID_COLUMNS if name in df.columns}
    )
