"""Column expressions shared by the jobs; all JVM-side, no Python UDFs."""

from pressroom.functions.columns import (
    base64_text, fold_accents, french_date, english_date, json_object,
    key_namespace, strict_base64_decode, strict_date, utc_day, utc_hour,
    utf16_length,
)

__all__ = [
    "base64_text", "fold_accents", "french_date", "english_date", "json_object",
    "key_namespace", "strict_base64_decode", "strict_date", "utc_day", "utc_hour",
    "utf16_length",
]
