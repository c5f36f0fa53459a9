nullif(
    translate(
        regexp_replace(trim(description, ' '), ' +', ' ', 'g'),
        'abcdefghijklmnopqrstuvwxyz',
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ),
    ''
)
