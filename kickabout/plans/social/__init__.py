"""Messages, friendships, media and likes."""
