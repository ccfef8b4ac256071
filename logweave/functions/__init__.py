"""Column expressions used across the jobs; all run inside the JVM."""

from logweave.functions.decode import as_text, utf8_text, is_utf8, text_or_null_word
from logweave.functions.draws import bounded_random_int

__all__ = ["as_text", "utf8_text", "is_utf8", "text_or_null_word", "bounded_random_int"]
