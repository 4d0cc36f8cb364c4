SELECT id, url, type FROM destination_media
