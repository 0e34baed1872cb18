"""The named analyses. Each takes a :class:`orderflow.model.Tables` bundle (plus
parameters) and returns a lazy DataFrame; nothing is collected to the driver."""
