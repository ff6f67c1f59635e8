-- Artist records with two valid dates, born after dying.
SELECT seq, artist_id, name, born_date AS born_on, died_date AS died_on
FROM artist_typed WHERE born_date > died_date
