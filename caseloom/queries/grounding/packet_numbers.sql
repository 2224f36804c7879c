-- The distinct numbers of each packet.
-- uses: packet_items, text_numbers
SELECT DISTINCT dataset_id, section_name, unnest(numbers) AS number_text
FROM packet_items JOIN text_numbers ON body = display_value
