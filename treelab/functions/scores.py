"""SQL expressions over per-class score arrays and class counts."""

from __future__ import annotations

from collections.abc import Sequence


def expanded_scores(n_classes: int = 2) -> list[str]:
    """Expand `raw_prediction` and `probability` into `raw_prediction<i>` and `score<i>` columns.

    A null array or an out-of-range index yields null.
    """
    return [
        f"get({array_col}, {index}) AS {prefix}{index}"
        for array_col, prefix in (
            ("raw_prediction", "raw_prediction"),
            ("probability", "score"),
        )
        for index in range(n_classes)
    ]


def valid_probability(class_index: int | str) -> str:
    """Return SQL for one element of `probability`, or null if it is missing or outside [0, 1]."""
    element = f"get(probability, {class_index})"
    return f"if({element} >= 0 AND {element} <= 1, {element}, NULL)"


def array_sum(array_expr: str) -> str:
    """Return SQL that sums an array's elements as a double."""
    return f"aggregate({array_expr}, 0D, (total, element) -> total + element)"


def compute_impurity(class_counts: str, criterion: str) -> str:
    """Return SQL for the 'gini' or 'entropy' impurity of an array of class counts."""
    terms = {
        "gini": "share * (1 - share)",
        "entropy": "if(share > 0, -share * log2(share), 0)",
    }
    proportions = f"transform({class_counts}, n -> n / {array_sum(class_counts)})"
    return array_sum(f"transform({proportions}, share -> {terms[criterion]})")


def gini_gain(left: Sequence[str], total: Sequence[str]) -> str:
    """Return SQL for a split's decrease in Gini impurity, which is null if either child is empty.

    `total` holds the class counts of the parent node and `left` those of its left child.
    """
    right = [
        f"({total_count} - {left_count})"
        for total_count, left_count in zip(total, left)
    ]

    def purity(counts: Sequence[str]) -> str:
        sum_of_squares = " + ".join(f"double({count}) * {count}" for count in counts)
        return f"try_divide({sum_of_squares}, {' + '.join(counts)})"

    return f"try_divide({purity(left)} + {purity(right)} - {purity(total)}, {' + '.join(total)})"
