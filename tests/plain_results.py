"""Report results worked out in plain Python, one account and one date at a time."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import fmean, pstdev

from shop_data import duck

DAY = dt.timedelta(days=1)
STEPS = ("view_product", "add_to_cart", "checkout", "purchase")


class Log:
    """The kept events of a folder by account, and its accounts."""

    def __init__(self, data_dir: str):
        con = duck(data_dir)
        self.by_user = defaultdict(list)
        for user, name, time, cents in con.sql("SELECT user_id, event_name, event_time, revenue_cents FROM shop_events").fetchall():
            if user is not None and time is not None:
                self.by_user[user].append((time, name, cents or 0))
        self.users = con.sql("SELECT user_id, signup_date, device FROM shop_users").fetchall()
        self.last = max(time for events in self.by_user.values() for time, *_ in events).date()

    def stages(self):
        rows = []
        for user, events in self.by_user.items():
            views = [time for time, name, _ in events if name == STEPS[0]]
            if views:
                first = min(views)
                later = [[t for t, name, _ in events if name == step and first <= t < first + DAY] for step in STEPS[1:]]
                rows.append((user, first, *(min(times, default=None) for times in later)))
        return rows

    def retention(self, group=lambda signup, device: (monday(signup),)):
        size, active = Counter(), Counter()
        for user, signup, device in self.users:
            if signup is None:
                continue
            size[group(signup, device)] += 1
            weeks = {(monday(time.date()) - monday(signup)).days // 7 for time, *_ in self.by_user.get(user, ())}
            active.update((*group(signup, device), week) for week in weeks if 0 <= week < 12)
        return {key: (n, size[key[:-1]]) for key, n in active.items()}

    def buyers(self):
        """Per report date: distinct buyers and revenue of the seven dates up to it."""
        dates = {time.date() for events in self.by_user.values() for time, *_ in events}
        result = {d: [0, 0] for d in dates}
        for events in self.by_user.values():
            bought = [(time.date(), cents) for time, name, cents in events if name == "purchase"]
            for d in {day + k * DAY for day, _ in bought for k in range(7)} & dates:
                result[d][0] += 1
                result[d][1] += sum(cents for day, cents in bought if d - 6 * DAY <= day <= d)
        return [(d, *values) for d, values in sorted(result.items())]

    def features(self):
        """Views, active dates, purchases and revenue of the last 28 days, for accounts with a view in them."""
        start, rows = max(t for e in self.by_user.values() for t, *_ in e) - 28 * DAY, []
        for user, events in self.by_user.items():
            recent = [event for event in events if event[0] >= start]
            names = Counter(name for _, name, _ in recent)
            if names["view_product"]:
                cents = sum(c for _, name, c in recent if name == "purchase")
                rows.append((user, names["view_product"], len({t.date() for t, *_ in recent}), names["purchase"], cents))
        return rows

    def active_dates(self, days):
        start = max(t for e in self.by_user.values() for t, *_ in e) - days * DAY
        return Counter(n for e in self.by_user.values() if (n := len({t.date() for t, *_ in e if t >= start})))

    def weeks(self):
        """For the latest seven dates and the seven before: users, buyers, new users, users with a cart, of these buyers."""
        result = []
        for end in (self.last, self.last - 7 * DAY):
            counts = [0] * 5
            for events in self.by_user.values():
                names = {name for time, name, _ in events if end - 6 * DAY <= time.date() <= end}
                if names:
                    new = min(time for time, *_ in events).date() > end - 7 * DAY
                    cart, buys = "add_to_cart" in names, "purchase" in names
                    counts = [a + b for a, b in zip(counts, (True, buys, new, cart, cart and buys), strict=True)]
            result.append(tuple(counts))
        return result


def monday(day: dt.date) -> dt.date:
    return day - day.weekday() * DAY


def z_scores(rows):
    columns = list(zip(*rows, strict=True))
    scaled = [[(v - fmean(c)) / (pstdev(c) or 1) for v in c] for c in columns[1:]]
    return {user: values for user, *values in zip(columns[0], *scaled, strict=True)}
