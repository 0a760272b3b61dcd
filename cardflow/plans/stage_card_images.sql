-- Staged artworks: trimmed name and the main-artwork flag.
SELECT card_id, ingesta_id, ingesta_ts, es_mock, trim(card_name, ' ') AS card_name,
       artwork_index, image_id, image_url, image_url_small, image_url_cropped,
       coalesce(artwork_index = 0, FALSE) AS is_main_artwork
FROM flat_card_images
