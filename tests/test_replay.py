"""The request log applied in one run, in parts and as a stream, against a model
that takes one request after the other."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyspark import jobs, schemas
from tallyspark.sources.tables import Tables
from tallyspark.streaming.intake import apply_batch, decisions_before

TEXT = ("customer_name", "customer_phone", "customer_email", "notes")
NEEDED = ("customer_name", "customer_phone", "product_id", "salesperson_id", "sale_price", "sale_date")


def text(value) -> str | None:
    if value is None:
        return None
    value = value if isinstance(value, str) else json.dumps(value)
    return value.strip() or None


def number(value) -> float | None:
    value = text(value)
    if value is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value) or math.isinf(float(value)):
        return None
    return float(value)


def money(value) -> Decimal | None:
    value = number(value)
    return None if value is None else (Decimal(math.floor(abs(value) * 100 + 0.5)) / 100).copy_sign(Decimal(value))


def whole(value) -> int | None:
    value = number(value)
    return int(value) if value is not None and value == math.floor(value) else None


def day(value) -> dt.date | None:
    try:
        return dt.date.fromisoformat(value) if re.fullmatch(r"\d{4}-\d\d-\d\d", value or "") else None
    except ValueError:
        return None


class Model:
    """All tables as dictionaries, changed by one request at a time."""

    def __init__(self, t: Tables):
        self.products = {r.id: r.asDict() for r in t.products.collect()}
        self.people = {r.id: r.asDict() for r in t.salespeople.collect()}
        self.held = {"product": {r["name"] for r in self.products.values()}, "salesperson": {r["name"] for r in self.people.values()}}
        self.sales = {r.id: r.asDict() for r in t.raw("course_sales").collect()}
        self.payments = {r.id: r.asDict() for r in t.raw("payments").distinct().collect()}
        self.paid = {}
        for p in self.payments.values():
            if p["deleted_at"] is None:
                self.paid[p["sale_id"]] = self.paid.get(p["sale_id"], 0) + p["amount"]
        self.decided: dict[int, str | None] = {}

    def apply(self, request) -> None:
        try:
            body = json.loads(request.body)
        except ValueError:
            body = None
        if not isinstance(body, dict) and request.kind != "delete":
            self.decided[request.seq] = "malformed"
            return
        self.decided[request.seq] = getattr(self, request.kind)(request, body)

    def dimension(self, request, body, rows, priced) -> str | None:
        name, own = text(body.get("name")), rows.get(request.target_id)
        if request.target_id is not None and own is None:
            return "not_found"
        if (own is None or "name" in body) and name is None:
            return "name_required"
        held = self.held[request.kind]
        taken = name is not None and any(r["name"] == name and r is not own for r in rows.values()) or name in held and (own or {}).get("first", (own or {}).get("name")) != name
        if taken:
            return "name_taken"
        price = money(body.get("price"))
        if priced and (own is None or "price" in body) and (price is None or price < 0):
            return "price_invalid"
        if "active" in body and not isinstance(body["active"], bool):
            return "malformed"
        if own is None:
            own = rows[max(rows, default=0) + 1] = {"active": True, "first": None}
        else:
            own.setdefault("first", own["name"])
        own |= ({"name": name} if name else {}) | ({"price": price} if price is not None and priced else {}) | ({"active": body["active"]} if "active" in body else {})
        return None

    def product(self, request, body):
        return self.dimension(request, body, self.products, True)

    def salesperson(self, request, body):
        return self.dimension(request, body, self.people, False)

    def sale(self, request, body) -> str | None:
        errors = [f"{n}_required" for n in ("customer_name", "customer_phone") if text(body.get(n)) is None]
        errors += [f"{n}_required" for n in ("product_id", "salesperson_id") if n not in body or text(body[n]) and whole(body[n]) is None]
        if errors:
            return ",".join(errors)
        product, person = (rows.get(whole(body[n]) or 0) for n, rows in (("product_id", self.products), ("salesperson_id", self.people)))
        product, person = (r if r and r["active"] else None for r in (product, person))
        price = money(body["sale_price"]) if text(body.get("sale_price")) else product and product["price"]
        amount, given = money(body.get("amount_received")), text(body.get("amount_received"))
        age = whole(body.get("age"))
        checks = {
            "product_unknown": product is None, "salesperson_unknown": person is None, "price_invalid": price is None or price < 0,
            "amount_invalid": given and (amount is None or amount <= 0 or price is not None and amount > price),
            "mode_invalid": given and body.get("payment_mode") not in schemas.PAYMENT_MODES,
            "gender_invalid": text(body.get("gender")) and body["gender"] not in schemas.GENDERS,
            "age_invalid": text(body.get("age")) and not (age is not None and 5 <= age <= 99),
            "profession_invalid": text(body.get("profession")) and body["profession"] not in schemas.PROFESSIONS,
            "source_invalid": text(body.get("source")) and body["source"] not in schemas.SOURCES,
            "date_invalid": text(body.get("sale_date")) and day(body["sale_date"]) is None}
        if any(checks.values()):
            return ",".join(code for code, wrong in checks.items() if wrong)
        new = max(self.sales) + 1
        self.sales[new] = {n: text(body.get(n)) for n in TEXT} | {
            "id": new, "product_id": whole(body["product_id"]), "salesperson_id": whole(body["salesperson_id"]), "sale_price": price,
            "sale_date": day(body.get("sale_date")) or request.received_at.date(), "deleted_at": None}
        if given:
            self.pay(request, new, amount, self.sales[new]["sale_date"])
        return None

    def pay(self, request, sale, amount, paid_on) -> None:
        new = max(self.payments) + 1
        self.payments[new] = {"id": new, "sale_id": sale, "amount": amount, "paid_on": paid_on}
        self.paid[sale] = self.paid.get(sale, 0) + amount

    def live(self, request):
        sale = self.sales.get(request.target_id)
        return sale if sale and sale["deleted_at"] is None else None

    def payment(self, request, body) -> str | None:
        sale, amount = self.live(request), money(body.get("amount"))
        if not sale or sale["product_id"] not in self.products or sale["salesperson_id"] not in self.people:
            return "sale_not_found"
        if amount is None or amount <= 0:
            return "amount_invalid"
        if amount > sale["sale_price"] - self.paid.get(sale["id"], 0):
            return "over_balance"
        if body.get("mode") not in schemas.PAYMENT_MODES:
            return "mode_invalid"
        if text(body.get("paid_on")) and day(text(body["paid_on"])) is None:
            return "date_invalid"
        self.pay(request, sale["id"], amount, day(text(body.get("paid_on"))) or request.received_at.date())
        return None

    def edit(self, request, body) -> str | None:
        sale = self.live(request)
        if not sale:
            return "sale_not_found"
        read = {"sale_price": money, "product_id": whole, "salesperson_id": whole, "sale_date": lambda v: day(text(v))}
        new = {n: read.get(n, text)(v) for n, v in body.items() if n in schemas.EDITABLE_FIELDS}
        bad = {n for n in new if text(body[n]) and (
            new[n] is None or n == "sale_price" and new[n] < 0 or n == "product_id" and new[n] not in self.products
            or n == "salesperson_id" and new[n] not in self.people)}
        for name, code in (("sale_price", "price_invalid"), ("product_id", "product_unknown"), ("salesperson_id", "salesperson_unknown"), ("sale_date", "date_invalid")):
            if name in bad:
                return code
        if any(new[n] is None for n in new if n in NEEDED):
            return "required_cleared"
        if all(new[n] == sale[n] or new[n] is None and text(sale[n]) is None for n in new):
            return "no_change"
        sale |= new
        return None

    def delete(self, request, body) -> str | None:
        sale = self.live(request)
        if not sale:
            return "sale_not_found"
        sale["deleted_at"] = request.received_at
        return None

    def ledger(self) -> dict:
        return {
            i: (s["sale_price"], self.paid.get(i, 0), s["sale_date"], self.products[s["product_id"]]["name"], self.people[s["salesperson_id"]]["name"], text(s["notes"]))
            for i, s in self.sales.items() if s["deleted_at"] is None and s["product_id"] in self.products and s["salesperson_id"] in self.people}


def ledger_rows(ledger) -> dict:
    return {r.id: (r.sale_price, r.collected, r.sale_date, r.product_name, r.salesperson_name, text(r.notes)) for r in ledger.collect()}


@pytest.fixture(scope="module")
def desk(spark, small):
    tables = Tables(spark, small)
    log = sorted(tables.raw("request_log").distinct().collect(), key=lambda r: r.seq)
    return tables, log


def test_a_run_equals_one_request_after_the_other(spark, small, desk, tmp_path):
    tables, log = desk
    model = Model(tables)
    for request in log:
        if hasattr(model, request.kind):
            model.apply(request)
    target = str(tmp_path / "desk")
    first = ledger_rows(jobs.apply_request_log(spark, small, target))
    assert first == model.ledger()
    outcomes = spark.read.parquet(f"{target}/outcomes").collect()
    assert {r.seq: r.reason for r in outcomes if r.kind not in ("role", "account")} == model.decided
    assert sorted(r.seq for r in outcomes) == [r.seq for r in log]
    assert ledger_rows(jobs.apply_request_log(spark, small, target)) == first  # a second run adds nothing
    assert spark.read.parquet(f"{target}/outcomes").where("batch_id = 2").count() == 0
    new = spark.read.parquet(f"{target}/payments")
    assert {r.id: r.amount for r in new.collect()} == {i: p["amount"] for i, p in model.payments.items() if "mode" not in p}


def test_batches_on_odd_stored_rows(spark, tmp_path):
    """A made-up desk: a sale stored twice, a deleted one, requests that name no sale, and a batch of new sales only."""
    made = dt.datetime(2026, 1, 1)

    def sale(i, deleted=None):
        return (i, "Ravi", "9876543210", None, 1, 1, Decimal(100), made.date(), None, deleted, made, made, None, None, None, None, None)

    stored = [spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in {
        "course_sales": [sale(5), sale(5), sale(6, made), sale(7)], "payments": [(40, 7, Decimal(10), "UPI", made.date(), None, None, made)],
        "products": [(1, "Python", Decimal(100), True, made)], "salespeople": [(1, "Asha", True, made)]}.items()]
    new = {"customer_name": "Mina", "customer_phone": "9876543211", "product_id": 1, "salesperson_id": 1, "amount_received": 60, "payment_mode": "UPI"}
    paid = {"amount": 30, "mode": "Cash"}
    requests = [("payment", None, paid), ("payment", 5, paid), ("sale", None, new), ("edit", 6, {"notes": "x"}), ("payment", 8, paid), ("sale", None, new)]
    log = [(i, made, kind, target, json.dumps(body)) for i, (kind, target, body) in enumerate(requests, 1)]
    out = str(tmp_path)
    for n, rows in enumerate((log[:5], log[5:])):
        apply_batch(spark.createDataFrame(rows, schemas.REQUEST_LOG), *stored, out, n)
    decided = decisions_before(spark, out).orderBy("seq").collect()
    assert [(r.sale_id, r.reason, r.payment and r.payment.id) for r in decided] == [
        (None, "sale_not_found", None), (5, None, 41), (8, None, 42), (6, "sale_not_found", None), (8, None, 43), (9, None, 44)]
    assert sorted(r.id for r in spark.read.parquet(f"{out}/course_sales").collect()) == [5, 5, 8, 9]
