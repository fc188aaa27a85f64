-- The width of about twenty bins over a range called span.
coalesce(
    list_min(list_filter(
        flatten([[(digit || 'e' || power)::DOUBLE FOR digit IN [1, 2, 5]] FOR power IN range(-20, 21)]),
        lambda width: span > 0 AND width >= span / 20
    )),
    1
)
