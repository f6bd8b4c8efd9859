-- All bots of the users who asked for a bot change.
SELECT * FROM bots WHERE user_id IN (SELECT user_id FROM bot_changes)
