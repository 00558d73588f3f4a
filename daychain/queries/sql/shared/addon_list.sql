[map_from_entries(
    [{'key': 'name', 'value': a.key}] || [
        {'key': e.key, 'value': e.value ->> '$'}
        FOR e IN map_entries(TRY_CAST(a.value AS MAP(VARCHAR, JSON))) IF e.key <> 'name'
    ]
) FOR a IN list_sort(installs)]
