"""Brute-force reference implementations of the models that share no code with the library."""

import datetime
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from statistics import fmean
from types import SimpleNamespace

import numpy as np

STATE_COLUMNS = (
    "estado_ida_origem",
    "estado_ida_destino",
    "estado_retorno_origem",
    "estado_retorno_destino",
)


def number(text):
    valid = text is not None and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return float(text) if valid and math.isfinite(float(text)) else None


def moment(date, time="00:00:00"):
    text = f"{date} {time}"
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        try:
            return datetime.datetime(*map(int, re.split("[- :]", text)))
        except ValueError:
            pass
    return None


def parse_event_date(text):
    parts = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text or "", re.ASCII)
    return parts and moment(f"{parts[3]}-{parts[2]:0>2}-{parts[1]:0>2}")


def purchases(export_rows, *, midnight=False):
    """Parse the export rows and return those with an email and a valid timestamp."""
    rows = [SimpleNamespace(**row) for row in export_rows]
    for row in rows:
        row.ts = moment(
            row.data_compra,
            "00:00:00" if midnight and row.hora_compra is None else row.hora_compra,
        )
        row.amount, row.tickets = number(row.valor_total_passagem), number(
            row.quantidade_passagens
        )
        row.route = (row.cidade_ida_origem, row.cidade_ida_destino)
    return [row for row in rows if row.email_cliente is not None and row.ts]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_email(rows):
    return group_rows(rows, lambda row: row.email_cliente)


def _calendar_features(ts):
    return [
        ts.year,
        ts.month,
        ts.day,
        ts.weekday(),
        ts.weekday() >= 5,
        ts.isocalendar().week,
    ]


def _add_one_hot_features(rows, values):
    levels = sorted(set(values) - {None})[1:]
    for row, value in zip(rows, values, strict=True):
        row.x += [value == level for level in levels]


def build_customer_rows(rows, *, censor_at_end=False):
    """Build the customer model's feature rows in timestamp order, dropping rows with null features."""
    rows = sorted(rows, key=lambda row: (row.ts, row.row_seq))
    for history in group_by_email(rows).values():
        amount_sum, amount_count = 0.0, 0
        for i, row in enumerate(history):
            row.event = i + 1 < len(history)
            censored_duration = (rows[-1].ts - row.ts).days if censor_at_end else 9999
            row.duration = (
                (history[i + 1].ts - row.ts).days if row.event else censored_duration
            )
            gap_days = (row.ts - history[i - 1].ts).days if i else None
            row.x = [
                row.amount,
                row.tickets,
                gap_days,
                i,
                amount_sum / amount_count if amount_count else None,
                *_calendar_features(row.ts),
            ]
            if row.amount is not None:
                amount_sum = amount_sum + row.amount
                amount_count = amount_count + 1
    for column in (
        "genero",
        "nome_categoria",
        "regiao_ida_origem",
        "regiao_ida_destino",
    ):
        _add_one_hot_features(rows, [getattr(row, column) for row in rows])
    return [row for row in rows if None not in row.x]


def build_route_rows(rows):
    """Build the route model's feature rows in route order, dropping rows with null features."""
    rows = sorted(
        rows,
        key=lambda row: (
            [(city is None, city or "") for city in row.route],
            row.ts,
            row.row_seq,
        ),
    )
    for history in group_by_email(rows).values():
        amount_sum = 0.0
        for i, row in enumerate(history):
            row.event = (
                i + 1 < len(history)
                and None not in row.route
                and history[i + 1].route == row.route
            )
            row.duration = (history[i + 1].ts - row.ts).days if row.event else 9999
            gap_days = (row.ts - history[i - 1].ts).days if i else None
            mean_amount = (
                amount_sum / i if i and history[i - 1].amount is not None else None
            )
            row.x = [
                row.amount,
                row.tickets,
                gap_days,
                i,
                mean_amount,
                *_calendar_features(row.ts),
                0,
                0,
                0,
                0,
            ]
            amount_sum += row.amount or 0
    for endpoint in (0, 1):
        for city, city_rows in group_rows(
            rows, lambda row, endpoint=endpoint: row.route[endpoint]
        ).items():
            mean_amount = fmean(
                [row.amount for row in city_rows if row.amount is not None] or [0]
            )
            for row in city_rows if city is not None else ():
                row.x[11 + endpoint], row.x[13 + endpoint] = (
                    len(city_rows) / len(rows),
                    mean_amount,
                )
    for column in ("genero", "nome_categoria"):
        values = [
            "nan" if getattr(row, column) is None else getattr(row, column)
            for row in rows
        ]
        counts = Counter(values)
        top_levels = sorted(sorted(counts), key=counts.get, reverse=True)[:10]
        _add_one_hot_features(
            rows, [value if value in top_levels else "OTHER" for value in values]
        )
    return [row for row in rows if None not in row.x]


def efron_log_likelihood(z, duration, event, beta):
    """Return the Cox partial log-likelihood, gradient and information matrix, summing one Efron term per event."""
    weight = np.exp(z @ beta)
    value = (z[event] @ beta).sum()
    gradient = z[event].sum(axis=0)
    information = np.zeros((len(beta), len(beta)))

    def compute_moments(mask):
        return (
            weight[mask].sum(),
            weight[mask] @ z[mask],
            (z[mask].T * weight[mask]) @ z[mask],
        )

    risk_moments = (0, 0, 0)
    for day in np.unique(duration)[::-1]:
        risk_moments = [
            total + delta
            for total, delta in zip(
                risk_moments, compute_moments(duration == day), strict=True
            )
        ]
        event_mask = (duration == day) & event
        tied_moments = compute_moments(event_mask)
        for fraction in np.arange(event_mask.sum()) / max(event_mask.sum(), 1):
            s0, s1, s2 = (
                risk - fraction * tied
                for risk, tied in zip(risk_moments, tied_moments, strict=True)
            )
            value -= np.log(s0)
            gradient = gradient - s1 / s0
            information += s2 / s0 - np.outer(s1, s1) / s0**2
    return value, gradient, information


def maximise(objective, num_params):
    params = np.zeros(num_params)
    value, gradient, information = objective(params)
    for _ in range(60):
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max(initial=0) < 1e-11:
            return params, information
        while not (candidate := objective(params + step))[0] >= value - 1e-9 * abs(
            value
        ):
            step /= 2
        params, (value, gradient, information) = params + step, candidate
    raise AssertionError("The test data has no finite optimum")


@dataclass
class Cox:
    coefficients: list
    std_errors: list
    days: np.ndarray
    hazards: np.ndarray

    def hazard(self, day):
        return float(np.interp(day, self.days, self.hazards))


def to_survival_arrays(rows):
    x, duration, event = zip(
        *((row.x, row.duration, row.event) for row in rows), strict=True
    )
    return np.array(x, float), np.array(duration), np.array(event, bool)


def fit_cox(rows, penalty=0.0):
    """Fit a Cox model on rows with `x`, `duration` and `event`, and set each row's `score` and 30-day `probability`."""
    x, duration, event = to_survival_arrays(rows)
    std = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(std > 0, std, 1)
    active_cols = []
    for i in range(x.shape[1]):
        if np.ptp(x[:, i]) > 0 and (
            penalty
            or np.linalg.matrix_rank(z[:, [*active_cols, i]], tol=1e-7)
            > len(active_cols)
        ):
            active_cols.append(i)
    z, ridge = z[:, active_cols], penalty * len(rows)

    def objective(beta):
        value, gradient, information = efron_log_likelihood(z, duration, event, beta)
        return (
            value - ridge * beta @ beta / 2,
            gradient - ridge * beta,
            information + ridge * np.eye(len(active_cols)),
        )

    beta, information = maximise(objective, len(active_cols))
    scores = (z * beta).sum(axis=1)
    days = np.unique(duration)
    weights = np.exp(scores)
    hazards = np.cumsum(
        [event[duration == day].sum() / weights[duration >= day].sum() for day in days]
    )

    def to_original_scale(values):
        return [
            dict(
                zip(active_cols, (values / std[active_cols]).tolist(), strict=True)
            ).get(i)
            for i in range(x.shape[1])
        ]

    model = Cox(
        to_original_scale(beta),
        to_original_scale(np.sqrt(np.diag(np.linalg.inv(information)))),
        days,
        hazards,
    )
    hazard_30d = model.hazard(30)
    for row, score in zip(rows, scores.tolist(), strict=True):
        row.score, row.probability = score, 1 - math.exp(-hazard_30d * math.exp(score))
    return model


def mean_probabilities(rows):
    return [
        {
            "email_cliente": email,
            "prob_30dias": fmean(row.probability for row in history),
        }
        for email, history in group_by_email(rows).items()
    ]


def most_likely_routes(rows):
    top_rows = (
        max(history, key=lambda row: row.probability)
        for history in group_by_email(rows).values()
    )
    return [
        {
            "email_cliente": row.email_cliente,
            "origem": row.route[0],
            "destino": row.route[1],
            "prob_30dias": row.probability,
        }
        for row in top_rows
    ]


def concordance(scores, durations, events):
    """Return the number of comparable pairs and the concordance index."""
    scores = np.array(scores)
    durations = np.array(durations)
    events = np.array(events, bool)
    num_pairs, num_concordant = 0, 0.0
    for i in np.flatnonzero(events):
        comparable_scores = scores[
            (durations > durations[i]) | ((durations == durations[i]) & ~events)
        ]
        num_pairs += len(comparable_scores)
        num_concordant += (comparable_scores < scores[i]).sum() + (
            comparable_scores == scores[i]
        ).sum() / 2
    return num_pairs, float(num_concordant / num_pairs) if num_pairs else None


def build_customer_event_pairs(export_rows, events):
    """Cross join customers with events, computing the classifier's features `x` and `label` for each pair."""
    rows = sorted(
        (
            SimpleNamespace(**row)
            for row in export_rows
            if row["email_cliente"] is not None
        ),
        key=lambda r: r.row_seq,
    )
    event_dates = [parse_event_date(event["data_evento"]) for event in events]
    pairs = []
    for email, history in group_by_email(rows).items():
        purchase_dates, origin_states, amounts, tickets = (
            [
                value
                for row in history
                if (value := parse(getattr(row, column))) is not None
            ]
            for column, parse in (
                ("data_compra", moment),
                ("estado_ida_origem", lambda text: text),
                ("valor_total_passagem", number),
                ("quantidade_passagens", number),
            )
        )
        states = {
            getattr(row, column) for row in history for column in STATE_COLUMNS
        } - {None}
        profile = [
            (amounts or [None])[-1],
            (tickets or [None])[-1],
            len(history),
            fmean(amounts) if amounts else None,
        ]
        for event, event_date in zip(events, event_dates, strict=True):
            x = [
                (
                    (event_date - max(purchase_dates)).days
                    if event_date and purchase_dates
                    else None
                ),
                origin_states[-1:] == [event["estado"]],
                *profile,
            ]
            label = int(event["estado"] in states)
            pairs.append(
                SimpleNamespace(
                    event_seq=event["row_seq"], email_cliente=email, x=x, label=label
                )
            )
    return pairs


def log_loss(probabilities, labels):
    probabilities = np.array(probabilities)
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def logistic_probabilities(weights, features):
    return np.exp(
        -np.logaddexp(0, -weights[0] - np.array(features, float) @ weights[1:])
    )


def fit_logistic(features, labels, c=1.0):
    """Return the intercept and weights that minimise the summed log loss plus |weights|² / (2c)."""
    x, labels = np.column_stack(
        [np.ones(len(labels)), np.array(features, float)]
    ), np.array(labels)
    ridge = np.append(0.0, np.full(x.shape[1] - 1, 1 / c))

    def objective(weights):
        probability = logistic_probabilities(weights, x[:, 1:])
        value = (
            labels * (x @ weights) - np.logaddexp(0, x @ weights)
        ).sum() - ridge @ weights**2 / 2
        information = (x.T * (probability * (1 - probability))) @ x + np.diag(ridge)
        return value, x.T @ (labels - probability) - ridge * weights, information

    return maximise(objective, x.shape[1])[0]
