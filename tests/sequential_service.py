"""In-memory reference implementation of the item service that processes requests sequentially."""

import math

from itemflow.schemas import REQUEST_SCHEMA
from tests.support import float32

NULL_ROW = (None,) * 6


class SequentialService:
    def __init__(self, catalog, new_ids_are_known=False):
        self.rows = {
            row[0]: (*row[:3], *(x and float32(x) for x in row[3:])) for row in catalog
        }
        self.highest_id = max(self.rows, default=0)
        self.changed_ids = []
        self._addressable_up_to = math.inf if new_ids_are_known else self.highest_id

    def serve_all(self, requests):
        """Process requests in seq order and return each response as (seq, kind, status, rows_changed, *row)."""
        request_dicts = [
            dict(zip(REQUEST_SCHEMA.names, row, strict=True)) for row in requests
        ]
        responses = []
        for request in sorted(request_dicts, key=lambda request: request["seq"]):
            status, rows_changed, row = getattr(
                self, f"_{request['kind']}", self._unknown
            )(request)
            responses.append(
                (request["seq"], request["kind"], status, rows_changed, *row)
            )
        return responses

    def _unknown(self, request):
        return "rejected", 0, NULL_ROW

    def _get_id(self, request):
        row = self._addressed(request)
        return ("found", 0, row) if row else ("not_found", 0, NULL_ROW)

    def _get_name(self, request):
        ids = self._named(request["path_name"])
        return ("found", 0, self.rows[ids[0]]) if ids else ("not_found", 0, NULL_ROW)

    def _delete(self, request):
        if not self._addressed(request):
            return "not_found", 0, NULL_ROW
        del self.rows[request["path_id"]]
        self.changed_ids.append(request["path_id"])
        return "deleted", 1, NULL_ROW

    def _update(self, request):
        if request["item_name"] is None or request["price"] is None:
            return "rejected", 0, NULL_ROW
        ids = self._named(request["item_name"])
        values = _stored(request["description"], request["price"], request["tax"])
        if not ids or not values:
            return "rejected" if ids else "not_found", 0, NULL_ROW
        for item_id in ids:
            self.rows[item_id] = (item_id, request["item_name"], *values)
        self.changed_ids += ids
        return "updated", len(ids), self.rows[ids[0]]

    def _upsert(self, request):
        name = request["path_name"]
        values = _stored(request["description"], request["price"], request["tax"])
        if None in (name, request["item_name"], values) or len(name) > 50:
            return "rejected", 0, NULL_ROW
        return (
            self._update(request)
            if self._named(name)
            else ("inserted", 1, self._add(name, values))
        )

    def _bulk(self, request):
        entries = request["entries"]
        if entries is None or any(
            entry is None or None in entry[0::2] for entry in entries
        ):
            return "rejected", 0, NULL_ROW
        previous_highest_id = self.highest_id
        for name, *body in entries:
            if not self._named(name) and len(name) <= 50 and _stored(*body):
                self._add(name, _stored(*body))
        inserted_count = self.highest_id - previous_highest_id
        return "inserted" if inserted_count else "not_found", inserted_count, NULL_ROW

    def _addressed(self, request):
        row = self.rows.get(request["path_id"])
        return row if row and row[0] <= self._addressable_up_to else None

    def _named(self, name):
        return sorted(item_id for item_id, row in self.rows.items() if row[1] == name)

    def _add(self, name, values):
        self.highest_id += 1
        self.changed_ids.append(self.highest_id)
        self.rows[self.highest_id] = (self.highest_id, name, *values)
        return self.rows[self.highest_id]


def _stored(description, price, tax):
    if price is None or tax is None or len(description or "") > 250:
        return None
    amounts = [float32(amount) for amount in (price, tax, price + tax)]
    return (description, *amounts) if all(map(math.isfinite, amounts)) else None
