import random

from lumbung.operators.allocation import allocate_payments_fifo


def reference_allocate(debts, payments):
    paid = dict.fromkeys((debt[0] for debt in debts), 0)
    settled_by = {}
    applied_to = {}
    for payment, payer, remaining in payments:
        for debt, debtor, amount in debts:
            if debtor == payer and (allocated := min(remaining, amount - paid[debt])):
                paid[debt], remaining = paid[debt] + allocated, remaining - allocated
                applied_to.setdefault(payment, debt)
                if paid[debt] == amount:
                    settled_by[debt] = payment
    return (
        {(debt, paid[debt], settled_by.get(debt)) for debt in paid},
        {(payment, applied_to.get(payment)) for payment, *_ in payments},
    )


def test_fifo_allocation_matches_sequential_reference(frame):
    rng = random.Random(8)

    def make_rows(owners):
        return [
            (n, rng.choice(owners), rng.choice([1, 2, 2, 4, 30])) for n in range(300)
        ]

    debts = make_rows([1, 1, 1, 2, 2, 3, 4, None])
    payments = make_rows([1, 1, 1, 2, 3, 3, 5, None])
    input_dfs = (
        frame("id int, owner int, amount int", rows) for rows in (debts, payments)
    )
    allocation = allocate_payments_fifo(*input_dfs, "owner", ["id"], ["id"])
    debt_rows = allocation.debts.select("id", "paid", "settled_by.id").collect()
    payment_rows = allocation.payments.select("id", "applied_to.id").collect()
    assert len(debt_rows) == len(payment_rows) == 300
    assert (set(debt_rows), set(payment_rows)) == reference_allocate(debts, payments)
