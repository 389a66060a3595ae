"""Column builders applied to whole tables; all of them run inside the JVM."""

from starwash.functions.text import (
    fold_accents, match_key, normalize_brand, normalize_percent, normalize_unit,
    sentinel_to_null, strip_ws, title_case, token_set_tokens, token_sort_key,
)
from starwash.functions.dates import (
    date_parts, day_from_key, day_key, next_day_key,
)
