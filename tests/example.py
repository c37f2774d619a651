"""A rating matrix small enough to check by hand: six users, five items, four held-out ratings."""

MATRIX = [
    [5, 4, 5, 4, None],
    [2, 1, 2, 5, None],
    [1, 3, 2, 4, None],
    [3, 3, 3, 3, 3],
    [4, 2, None, 1, 2],
    [None, None, None, None, 5],
]
HELD_OUT = [(0, 3, 4.0), (3, 2, 3.0), (4, 0, 4.0), (5, 4, 5.0)]
