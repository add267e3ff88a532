"""Column expressions: clock times, keys, boards and bins."""

from tickgrid.functions.binning import (
    board_type,
    good_price,
    good_volume,
    pixel_value,
    price_bin_linear,
    price_bin_tanh,
    price_limit,
    side_channel,
    volume_bin,
)
from tickgrid.functions.clock import (
    gap_label,
    minute_label,
    minute_of_day,
    session_slot,
    slot_start_second,
    time_to_seconds,
)
from tickgrid.functions.keys import (
    date_from_path,
    normalize_stock_id,
    parse_feed_date,
    parse_file_date,
    parse_number,
    stock_id_from_path,
    strip_ws,
)

__all__ = [
    "board_type",
    "date_from_path",
    "gap_label",
    "good_price",
    "good_volume",
    "minute_label",
    "minute_of_day",
    "normalize_stock_id",
    "parse_feed_date",
    "parse_file_date",
    "parse_number",
    "pixel_value",
    "price_bin_linear",
    "price_bin_tanh",
    "price_limit",
    "session_slot",
    "side_channel",
    "slot_start_second",
    "stock_id_from_path",
    "strip_ws",
    "time_to_seconds",
    "volume_bin",
]
