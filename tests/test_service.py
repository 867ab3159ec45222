"""Tests for the live service source with a stubbed HTTP transport. The token and URLs are fake."""

import json
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from querytrail import (
    BatchLog,
    HistoryLoader,
    HistoryTable,
    LiveService,
    LoadSettings,
    ServiceClient,
)
from querytrail.sources.request import FetchRequest
from querytrail.sources.service_client import ServiceError, file_token_provider
from tests.builders import at, make_df, history, ms, stored, values

URL = "https://history.example/queries"
TOKEN = "made-up-token"


def make_stub_client(*responses, token=TOKEN):
    """Return a client that receives the given responses in order, and a list that records its requests."""
    requests, response_iter = [], iter(responses)

    def send(request, timeout_seconds):
        requests.append(request)
        response = next(response_iter)
        if isinstance(response, int):
            raise HTTPError(
                request.full_url,
                response,
                "",
                {"Retry-After": "7"} if response == 429 else {},
                None,
            )
        if isinstance(response, Exception):
            raise response
        return response.encode()

    return (
        ServiceClient(URL, token, "https://history.example/me", attempts=5, send=send),
        requests,
    )


@pytest.fixture
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr(
        "querytrail.sources.service_client.time", SimpleNamespace(sleep=delays.append)
    )
    return delays


def test_pagination_sends_filters_once_then_page_token():
    client, requests = make_stub_client('{"next_page_token":"t"}', "{}")
    assert list(client.pages({"user_ids": [1, 2]}, {"max_results": 1000})) == [
        '{"next_page_token":"t"}',
        "{}",
    ]
    assert [urlsplit(request.full_url).query for request in requests] == [
        "filter_by.user_ids=1&filter_by.user_ids=2&max_results=1000",
        "page_token=t&max_results=1000",
    ]
    assert requests[1].unredirected_hdrs == {"Authorization": f"Bearer {TOKEN}"}


def test_transient_failures_are_retried_with_backoff(pauses):
    client, _ = make_stub_client(
        429, 503, TimeoutError(), '{"res":[{"cut', '{"id":"42"}'
    )
    assert client.current_user_id() == 42
    assert pauses[0] == 7 and pauses[1] <= pauses[2] <= pauses[3]


@pytest.mark.parametrize(
    "answers",
    [[401], [503] * 5, ['{"next_page_token":"t"}'] * 2, ['{"has_next_page":true}']],
)
def test_raises_on_auth_failure_exhausted_retries_or_broken_pagination(answers, pauses):
    client, requests = make_stub_client(*answers)
    with pytest.raises(ServiceError):
        list(client.pages({}, {}))
    assert len(requests) == len(answers)


def test_client_hides_token_in_repr_and_requires_tls():
    assert TOKEN not in repr(ServiceClient(URL, TOKEN))
    with pytest.raises(ValueError, match="TLS"):
        ServiceClient("http://history.example", TOKEN)


def test_refreshes_expired_token_and_raises_if_new_token_is_rejected(tmp_path):
    token_file = tmp_path / "token"
    client, requests = make_stub_client(
        "{}", 401, "{}", 401, 401, token=file_token_provider(str(token_file))
    )
    for token in ("first\n", "second\n"):
        token_file.write_text(token)
        list(client.pages({}, {}))
    assert [request.get_header("Authorization")[7:] for request in requests] == [
        "first",
        "first",
        "second",
    ]
    with pytest.raises(ServiceError, match="401"):
        list(client.pages({}, {}))


def make_fake_service(records, log_path):
    """Return a client for a fake service that serves ``records`` and appends each returned ID to ``log_path``."""

    def handle_request(request, timeout_seconds):
        params = {
            name.rpartition(".")[2]: value
            for name, value in parse_qs(urlsplit(request.full_url).query).items()
        }
        params |= json.loads(*params.pop("page_token", ['{"offset": 0}']))
        if (params["max_results"], params["include_metrics"]) != (
            ["1000"],
            ["false"],
        ) or len(request.full_url) > 8000:
            raise HTTPError(request.full_url, 400, "", {}, None)
        time_range = range(
            int(*params["start_time_ms"]), int(*params["end_time_ms"]) + 1
        )
        remaining = [
            record
            for record in records
            if record["query_start_time_ms"] in time_range
            and all(
                str(record[field]) in params[f"{field}s"]
                for field in record.keys() & {"user_id", "warehouse_id"}
            )
        ][params["offset"] :]
        with log_path.open("a") as log_file:
            log_file.write(
                "".join(f"{record['query_id']}\n" for record in remaining[:1000])
            )
        page_token = (
            json.dumps(params | {"offset": params["offset"] + 1000})
            if len(remaining) > 1000
            else None
        )
        return json.dumps(
            {"res": remaining[:1000], "next_page_token": page_token}
        ).encode()

    return ServiceClient(URL, TOKEN, send=handle_request)


def test_high_volume_time_range_fetches_each_record_exactly_once(
    spark, target, tmp_path
):
    start_ms = ms("04-01")
    end_ms = ms("04-01 00:00:01")
    starts = [
        start_ms - 1,
        start_ms,
        end_ms,
        end_ms + 1,
        *[start_ms + 500] * 2100,
        *[start_ms + 510 + n % 100 for n in range(1500)],
    ]
    records = [
        {"query_id": f"q{n}", "query_start_time_ms": start, "user_id": 1}
        for n, start in enumerate(starts)
    ]
    records.append(
        {"query_id": "bad", "query_start_time_ms": start_ms, "duration": "slow"}
    )

    quarantine = BatchLog(spark, target)
    service = LiveService(
        spark,
        make_fake_service(records, tmp_path / "journal"),
        quarantine,
        connections=3,
    )
    request = FetchRequest(
        at("04-01"),
        at("04-01 00:00:01"),
        at("04-02"),
        user_ids=[1],
        include_metrics=False,
    )
    expected_ids = sorted(
        f"q{n}" for n, start in enumerate(starts) if start_ms <= start <= end_ms
    )
    assert values(service.fetch(request), "query_id") == [
        (query_id,) for query_id in expected_ids
    ]
    assert values(quarantine.read(), "reason", "bad_field") == [
        ("bad_type", "duration")
    ]
    assert sorted((tmp_path / "journal").read_text().split()) == ["bad", *expected_ids]


@pytest.mark.parametrize("users", [0, 250])
def test_dataframe_id_filters_are_sent_in_batches(spark, target, tmp_path, users):
    records = [
        {"query_id": f"{n:03}", "user_id": n, "warehouse_id": f"w{n % 200}"}
        for n in range(400)
    ]
    log_path = tmp_path / "journal"
    log_path.touch()
    client = make_fake_service(
        [
            record | {"query_start_time_ms": ms("04-01") + record["user_id"]}
            for record in records
        ],
        log_path,
    )
    warehouses_df = make_df(spark, "id string", [(f"w{n}",) for n in range(150)])
    request = FetchRequest(
        at("04-01"),
        at("04-01 00:00:01"),
        at("04-02"),
        spark.range(users),
        warehouses_df,
        False,
    )
    fetched_df = LiveService(
        spark, client, BatchLog(spark, target), connections=2
    ).fetch(request)
    expected_ids = [f"{n:03}" for n in range(users) if n % 200 < 150]
    assert (
        [query_id for (query_id,) in values(fetched_df, "query_id")]
        == expected_ids
        == sorted(log_path.read_text().split())
    )


def test_failed_fetch_leaves_table_unchanged(spark, target, tmp_path):
    table = HistoryTable.from_rows(
        history(spark, stored("a", "04-01", "RUNNING")), target
    )
    failing_service = LiveService(
        spark,
        make_fake_service([], tmp_path / "journal"),
        table.side_log("rejected_fetches"),
        connections=1,
    )
    with pytest.raises(Exception, match="status 400"):
        HistoryLoader(
            spark,
            failing_service,
            LoadSettings(target, include_metrics=True),
            clock=lambda: at("04-02"),
        ).run()
    assert values(table.read(), "query_id", "status") == [("a", "RUNNING")]
