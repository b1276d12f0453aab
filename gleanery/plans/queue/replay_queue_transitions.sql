{{replayed_queue}}
