SELECT * FROM caught_up__crosswalk_history
