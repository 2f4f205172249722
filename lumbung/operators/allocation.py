"""FIFO allocation of payments to debts without a many-to-many join.

Running totals place each owner's debts and payments on the same cumulative amount axis. A single
sweep along it finds the amount paid by the end of each debt and the number of debts settled before
each payment. A single owner's rows are distributed across many tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from lumbung.operators.joins import lookup
from lumbung.operators.ordered import add_running_totals
from lumbung.session import run_in_parallel
from lumbung.sources.scratch import materialize


class Allocation(NamedTuple):
    """Allocated debts and payments, each with all its input columns.

    ``debts`` adds the ``paid`` amount and ``settled_by``, a struct of the ordering columns of the
    payment that settled the debt. ``payments`` adds ``applied_to``, a struct of the ordering columns
    of the first debt the payment was applied to. Either struct is null if there is no such row.
    """

    debts: DataFrame
    payments: DataFrame


def allocate_payments_fifo(
    debts: DataFrame,
    payments: DataFrame,
    owner_col: str,
    debt_order: Sequence[str],
    payment_order: Sequence[str],
) -> Allocation:
    """Apply each owner's payments to their debts in order, carrying any remainder to the next debt.

    Both inputs must have a positive integer or decimal ``amount`` and an ordering that is unique
    per owner. A null owner is treated as a regular key.
    """

    def add_cumulative_amounts(side: tuple[DataFrame, Sequence[str]]) -> DataFrame:
        df, order_cols = side
        with_totals = add_running_totals(
            df, order_cols, {"_number": lit(1), "_end": col("amount")}, [owner_col]
        )
        return with_totals.select(
            owner_col, "_number", "_end", struct(*df.columns).alias("row")
        )

    sides = [(debts, debt_order), (payments, payment_order)]
    cumulative_debts, cumulative_payments = run_in_parallel(
        debts.sparkSession, add_cumulative_amounts, sides
    )
    debt_ends = cumulative_debts.select(
        owner_col, col("_end").alias("at"), col("row").alias("debt")
    )
    payment_starts = cumulative_payments.selectExpr(
        owner_col, "_end - row.amount AS at", "row AS payment"
    )

    # A payment that starts exactly where a debt ends applies to the next debt, so payments sort last on ties.
    is_payment = col("payment").isNotNull()
    increments = {
        "debts": (~is_payment).cast("int"),
        "payments": is_payment.cast("int"),
        "received": col("payment.amount"),
    }
    events = debt_ends.unionByName(payment_starts, allowMissingColumns=True)
    event_totals = materialize(
        add_running_totals(events, ["at", is_payment], increments, [owner_col])
    )

    def join_counterpart(
        df: DataFrame, other_df: DataFrame, order_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        counterpart_key = struct(
            *(col("row")[column].alias(column) for column in order_cols)
        )
        lookup_df = other_df.select(
            owner_col, "_number", counterpart_key.alias(output_col)
        )
        return lookup(
            df, lookup_df, [owner_col, "_number"], "left", match_nulls=True
        ).drop("_number")

    amount = col("debt.amount")
    shortfall = greatest(col("at") - col("received"), lit(0))
    allocated_debts = event_totals.filter(~is_payment).select(
        "debt.*",
        (amount - least(shortfall, amount))
        .cast(debts.schema["amount"].dataType)
        .alias("paid"),
        when(shortfall == 0, col("payments")).alias("_number"),
    )
    allocated_payments = event_totals.filter(is_payment).select(
        "payment.*", (col("debts") + 1).alias("_number")
    )
    return Allocation(
        join_counterpart(
            allocated_debts, cumulative_payments, payment_order, "settled_by"
        ),
        join_counterpart(
            allocated_payments, cumulative_debts, debt_order, "applied_to"
        ),
    )
