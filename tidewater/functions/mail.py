"""Mail header helpers: sender address and month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.times import utc_format


def sender_address(sender: Column) -> Column:
    """The address of a sender: the text after its last '<' with one final '>' removed.

    A sender without '<' is taken whole.  Case and spaces are kept.
    """
    after = F.substring_index(sender, "<", -1)
    trimmed = F.when(after.endswith(">"), after.substr(F.lit(1), F.length(after) - 1)).otherwise(after)
    return F.when(F.instr(sender, "<") > 0, trimmed).otherwise(sender)


def mail_month(sent_at: Column) -> Column:
    """The UTC month of a mail as yyyy-MM."""
    return utc_format(sent_at, "yyyy-MM")
