"""Brute-force reference implementations of the sequential matching rules."""

from collections import defaultdict
from itertools import combinations, product


def nulls_first_key(*values):
    return tuple((value is not None, value) for value in values)


def row_key(row):
    return (
        row.reconciliation,
        row.reconciliation_date,
        row.side,
        row.id,
        row.amount,
        row.rn,
    )


def groups(rows, key):
    """Group rows by ``key``, skipping rows whose key contains a null."""
    rows_by_key = defaultdict(list)
    for row in rows:
        if None not in key(row):
            rows_by_key[key(row)].append(row)
    return rows_by_key


def _candidate_pairs(group):
    return product(
        *(
            [row for row in group if row.side == side]
            for side in ("primary", "counterpart")
        )
    )


def match_greedily(candidates):
    matched, pairs = set(), []
    for primary, counterpart in candidates:
        if primary not in matched and counterpart not in matched:
            matched |= {primary, counterpart}
            pairs.append((primary, counterpart))
    return pairs


def carry_forward(breaks):
    """Return (earlier break, clearing break) pairs."""
    pairs = []
    for group in groups(
        breaks, lambda row: (row.reconciliation, row.id, row.amount)
    ).values():
        pending = []
        for row in sorted(group, key=lambda row: (row.reconciliation_date, row.rn)):
            for earlier in pending:
                if (
                    earlier.side != row.side
                    and 1
                    <= (row.reconciliation_date - earlier.reconciliation_date).days
                    <= 7
                ):
                    pending.remove(earlier)
                    pairs.append((earlier, row))
                    break
            else:
                pending.append(row)
    return pairs


def _group_by_id(breaks):
    rows_with_amount = [row for row in breaks if row.amount is not None]
    return groups(
        rows_with_amount,
        lambda row: (row.reconciliation, row.reconciliation_date, row.id or None),
    ).values()


def splits(breaks):
    def sum_amounts(group, side):
        return sum(row.amount for row in group if row.side == side)

    two_sided_groups = (
        group
        for group in _group_by_id(breaks)
        if len(group) >= 3 and len({row.side for row in group}) == 2
    )
    return [
        group
        for group in two_sided_groups
        if sum_amounts(group, "primary") == sum_amounts(group, "counterpart")
    ]


def tolerance(breaks):
    candidates = [
        (p, c)
        for group in _group_by_id(breaks)
        for p, c in _candidate_pairs(group)
        if abs(p.amount - c.amount) <= 100
    ]
    sort_keys = {
        (p, c): (abs(p.amount - c.amount), p.amount, p.rn, c.amount, c.rn)
        for p, c in candidates
    }
    return match_greedily(sorted(candidates, key=sort_keys.get))


def payer(row):
    return (
        row.origin_rut
        if row.reconciliation == "INCOMING PAYMENTS"
        else row.origin_account
    ) or None


def time_gap_seconds(primary, counterpart):
    return abs(int((primary.event_time - counterpart.event_time).total_seconds()))


def payer_time(breaks):
    timestamped_rows = [row for row in breaks if row.event_time]
    rows_by_key = groups(
        timestamped_rows,
        lambda row: (
            row.reconciliation,
            row.reconciliation_date,
            payer(row),
            row.amount,
        ),
    )
    candidates = [
        (p, c)
        for group in rows_by_key.values()
        for p, c in _candidate_pairs(group)
        if time_gap_seconds(p, c) <= 300
    ]
    sort_keys = {
        (p, c): nulls_first_key(time_gap_seconds(p, c), p.id, p.rn, c.id, c.rn)
        for p, c in candidates
    }
    return match_greedily(sorted(candidates, key=sort_keys.get))


def assign_waterfall_rules(breaks):
    """Map each break to the first rule that resolves it, or to "open" if none does."""
    rule_by_break = dict.fromkeys(breaks, "open")
    rules = {
        "carry_forward": carry_forward,
        "split": splits,
        "tolerance": tolerance,
        "payer_time": payer_time,
    }
    for name, rule in rules.items():
        for resolved in rule([row for row in breaks if rule_by_break[row] == "open"]):
            rule_by_break.update(dict.fromkeys(resolved, name))
    return rule_by_break


def find_connected_components(nodes, edges):
    """Return the connected components of ``nodes``. An edge may link any number of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        merged = set().union(*(component_by_node[node] for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_node.values()}


def _signed_amount(row):
    return row.amount if row.side == "primary" else -row.amount


def _has_both_sides(group):
    return len({row.side for row in group}) == 2


def _sort_by_event_time(group):
    timestamped_rows = (row for row in group if row.event_time)
    return sorted(
        timestamped_rows,
        key=lambda row: nulls_first_key(
            row.event_time, row.side, row.id, row.amount, row.rn
        ),
    )


def _find_zero_sum_runs(group, seconds):
    sorted_rows, start = _sort_by_event_time(group), 0
    while start < len(sorted_rows):
        candidate_runs = (
            sorted_rows[start:end] for end in range(start + 1, len(sorted_rows) + 1)
        )
        run = next(
            (rows for rows in candidate_runs if not sum(map(_signed_amount, rows))), []
        )
        if _has_both_sides(run) and time_gap_seconds(run[0], run[-1]) <= seconds:
            yield run
            start += len(run) - 1
        start += 1


def _find_balanced_sessions(group, pause):
    sessions = []
    for row in _sort_by_event_time(group):
        if not sessions or time_gap_seconds(sessions[-1][-1], row) > pause:
            sessions.append([])
        sessions[-1].append(row)
    for session in sessions:
        sorted_by_amount = sorted(
            reversed(session), key=lambda row: (_signed_amount(row), row.side)
        )
        for excluded in (
            subset
            for size in range(3)
            for subset in combinations(sorted_by_amount, size)
        ):
            remaining = [row for row in session if row not in excluded]
            if (
                len(remaining) > len(excluded)
                and _has_both_sides(remaining)
                and not sum(map(_signed_amount, remaining))
            ):
                yield remaining
                break


def find_balanced_groups(breaks):
    """Return each balanced group as a (basis, member row keys) pair. ``breaks`` must have a ``payer`` column."""
    matchers = {
        "payer_stretch": lambda group: _find_zero_sum_runs(group, 3600),
        "payer_sitting": lambda group: _find_balanced_sessions(group, 3600),
        "payer_total": lambda group: (
            [group]
            if _has_both_sides(group) and not sum(map(_signed_amount, group))
            else []
        ),
        "time_stretch": lambda group: _find_zero_sum_runs(group, 300),
    }
    balanced_groups = set()
    unmatched = {row for row in breaks if row.amount}
    for basis, matcher in matchers.items():
        for partition in groups(
            unmatched,
            lambda row: (*row_key(row)[:2], basis == "time_stretch" or row.payer),
        ).values():
            for group in matcher(partition):
                balanced_groups.add((basis, frozenset(map(row_key, group))))
                unmatched -= set(group)
    return balanced_groups
