"""Column expressions shared by the jobs: time arrays, UTC calendar keys, rounding, draws."""

from orderlens.functions.draws import pick, uniform
from orderlens.functions.numbers import exact_mean_2dp, round_half_up
from orderlens.functions.timestamps import (
    decode_time_parts,
    encode_time_parts,
    folder_date,
    is_undecodable,
    utc_date,
    utc_hour,
)

__all__ = [
    "decode_time_parts",
    "encode_time_parts",
    "exact_mean_2dp",
    "folder_date",
    "is_undecodable",
    "pick",
    "round_half_up",
    "uniform",
    "utc_date",
    "utc_hour",
]
