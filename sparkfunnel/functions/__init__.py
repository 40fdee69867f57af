"""Column-expression helpers built only from Spark's built-in functions (JVM side, codegen)."""

from sparkfunnel.functions.hashing import keyed_uniform
from sparkfunnel.functions.numeric import (
    chi2_1df_upper_tail,
    normal_two_sided_tail,
    round_half_even,
    safe_div,
)
from sparkfunnel.functions.text import normalized

__all__ = [
    "chi2_1df_upper_tail",
    "keyed_uniform",
    "normal_two_sided_tail",
    "normalized",
    "round_half_even",
    "safe_div",
]
