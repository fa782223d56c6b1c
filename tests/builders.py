"""Small hand-built inputs with the landed tables' nested schemas."""

from __future__ import annotations

import datetime as dt

from tallyspark.sources.tables import CHAT_UPDATES_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def message(chat_id, text=None, date=0, username=None, document=None):
    return {"message_id": 1, "chat": {"id": chat_id, "type": "private"},
            "from": {"id": chat_id, "username": username, "first_name": None, "language_code": None},
            "text": text, "date": date, "document": document}


def callback(user_id, data):
    return {"id": "cb", "from": {"id": user_id, "username": None}, "chat_instance": "ci", "data": data}


def updates(spark, rows):
    """rows: (update_id, bot, received_at seconds after 2024-01-01, message, callback)."""
    data = [(u, bot, EPOCH + dt.timedelta(seconds=rec), msg, cb) for u, bot, rec, msg, cb in rows]
    return spark.createDataFrame(data, CHAT_UPDATES_SCHEMA)


def texts(spark, bot, items):
    """items: (update_id, chat_id, date, text) as messages of one bot."""
    return updates(spark, [(u, bot, d, message(c, t, d), None) for u, c, d, t in items])
