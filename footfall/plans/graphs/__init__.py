"""Graph analytics on events: identity resolution and page transitions."""
