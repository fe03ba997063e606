"""The shortcuts across a segment never claim a wrong state, and apply where they are meant to."""

import random
from itertools import accumulate, repeat

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.functions.times import MICROS
from shelfwatch.plans.pause_rule import ThrottleRule
from shelfwatch.plans.stock_rule import StockRule

RULE = StockRule()

units = st.integers(-5, 30) | st.integers(-(2**63), 2**63 - 1)
stocks = st.integers(-20, 200) | st.integers(0, 2**62)


def closing_stock(stock, moves):
    for ships, count in moves:
        if not ships:
            stock += count
        elif count <= stock:
            stock -= count
    return stock


def predict_from_guess(opening, moves, guess=0):
    chunks = (zip(*moves[begin : begin + 97]) for begin in range(0, len(moves), 97))
    return RULE.predict(opening, RULE.attempt(guess, chunks))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.booleans(), units), max_size=30),
    st.integers(1, 40),
    stocks,
    stocks,
)
def test_a_proven_prediction_is_right(pattern, repeats, guess, opening):
    moves = pattern * repeats
    assert predict_from_guess(guess, moves, guess) == (
        closing_stock(guess, moves),
        True,
    )
    closing, proven = predict_from_guess(opening, moves, guess)
    assert not proven or closing == closing_stock(opening, moves)


def test_an_outline_knows_the_lowest_opening_that_it_holds_for():
    dice = random.Random(2)
    moves = [(dice.random() < 0.55, dice.randint(-2, 60)) for _ in range(1_500)]
    outcomes = {
        opening: predict_from_guess(opening, moves, guess=-99_999)
        for opening in range(0, 9_000, 7)
    }
    assert {proven for _, proven in outcomes.values()} == {False, True}
    for opening, (closing, proven) in outcomes.items():
        assert not proven or closing == closing_stock(opening, moves)


def test_a_flood_of_refused_shipments_is_crossed_from_any_low_stock():
    flood = [(True, 2_000 + n) for n in range(1_000)]
    assert predict_from_guess(1_999, flood) == (1_999, True)


def test_a_well_stocked_item_is_crossed_despite_giant_shipments():
    dice = random.Random(1)
    moves = [
        (dice.random() < 0.7, dice.randint(1, 10**10 if n % 50 == 0 else 40))
        for n in range(5_000)
    ]
    for opening in (10**9, 7 * 10**9, 10**11):
        assert predict_from_guess(opening, moves) == (
            closing_stock(opening, moves),
            True,
        )


def test_every_opening_near_the_guess_is_proven_whatever_the_pack_size():
    dice = random.Random(3)
    for pack in (1, 12, 1_000):
        moves = [
            (True, pack) if n % 9 else (False, dice.randint(1, 9 * pack))
            for n in range(900)
        ]
        chunks = [
            list(zip(*moves[begin : begin + 97])) for begin in range(0, len(moves), 97)
        ]
        trial = RULE.attempt(5_000, chunks)
        for opening in range(1_000, 9_000, 37):
            assert RULE.predict(opening, trial) == (closing_stock(opening, moves), True)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 9), max_size=40), *[st.none() | st.integers(-20, 60)] * 2
)
def test_a_pause_is_carried_across_a_segment_from_any_opening(gaps, guess, notified):
    rule = ThrottleRule(10)
    times = [second * MICROS for second in accumulate(gaps)]
    guess, opening = (
        (second and second * MICROS, 4, None) for second in (guess, notified)
    )
    states = {"item": opening}
    rule.scan(states, repeat("item"), times)
    closing, proven = rule.predict(opening, rule.attempt(guess, [[times]]))
    assert proven and closing[:2] == states["item"][:2]
