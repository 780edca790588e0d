-- One row per cell of `scoped`, with its column's name and type and its value as text.
cells AS (
    SELECT column_name, cell.kind, cell.text
    FROM (
        UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM scoped)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
