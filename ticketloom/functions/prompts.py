"""Column expressions that build the LLM prompts used by the jobs."""

from string import Template

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit

from ticketloom.functions.text import Text, or_default

RATING_INSTRUCTION = "Rate this ticket Low, Medium or High."

# Few-shot examples: synthetic tickets and their expected summaries.
SUMMARY_EXAMPLES = (
    (
        "Morning! The hall is shut on the 14th, so no truck that day please.",
        "Cancel the delivery on the 14th.",
    ),
    (
        "Forgot the lentils, sorry. Can 6 cases still go on our order?",
        "Add 6 cases of lentils to the order.",
    ),
    (
        "The portal keeps rejecting my password and the link has expired.",
        "Reset the portal password.",
    ),
    ("Lovely to meet you all last week, and thanks again.", "None"),
    (
        "We were billed twice for May. Statement attached.",
        "Refund the double charge for May.",
    ),
    ("I am away until Monday and will read your mail then.", "None"),
)

_SUMMARY_TEMPLATE = (
    "State in one sentence what the support desk is asked to do. Leave out greetings, names and signatures. "
    "If nothing is asked, answer None.\n\n"
    + "".join(
        f"Ticket: {ticket}\nSummary: {summary}\n\n"
        for ticket, summary in SUMMARY_EXAMPLES
    )
    + "Ticket: $description\nSummary:"
)

_SUBTOPICS_TEMPLATE = """These support tickets belong to topic $topic.
Keywords: $keywords
Tickets:$digest

Name one to five kinds of request within this topic, each in two to five words. They must not overlap, and
must suit future tickets too, so mention no names, dates or codes. Answer with this JSON and nothing else:
{"id": $topic, "subtopics": ["<kind of request>"]}"""

_FIELDS_TEMPLATE = """These tickets about "$subtopic" were solved by the support desk.

$examples

Which pieces of information does it take to solve such a ticket? Mark each "user" if the customer has to
give it, or "system" if the desk can look it up. Answer with this JSON and nothing else:
{"fields": {"<name of the information>": "<user or system>"}}"""

_REPLY_TEMPLATE = """You answer for a support desk. To solve this case you need from the customer: [$fields].

$transcript

If the conversation lacks any of that, ask for it politely; otherwise confirm the details and say goodbye.
Answer with this JSON on one line and nothing else:
{"response": "<your message>", "solved": <true if nothing is lacking, else false>}"""

_NOTES_TEMPLATE = """This is one part of a long support chat. Solving the case takes from the customer: [$fields].

$transcript

Note in a line or two what the customer wants, and each such detail that they give, word for word.
Notes:"""

_RATING_TEMPLATE = """$instruction
Description: "$description"
Request Category: "$category"
Priority:"""


def render_template(template: str, **values: Text) -> Column:
    """Replace each `$name` placeholder in the template with the matching column's value, verbatim."""
    parts, position = [], 0
    for placeholder in Template.pattern.finditer(template):
        parts += [
            lit(template[position : placeholder.start()]),
            values[placeholder["named"]],
        ]
        position = placeholder.end()
    return concat(*parts, lit(template[position:]))


def summary_prompt(description: Text) -> Column:
    """Build a few-shot prompt for a one-sentence, actionable ticket summary."""
    return render_template(_SUMMARY_TEMPLATE, description=description)


def subtopic_prompt(topic: Column, keywords: Text, digest: Text) -> Column:
    """Build the prompt for a topic's subtopics from its keywords and sample tickets."""
    return render_template(
        _SUBTOPICS_TEMPLATE,
        topic=topic.cast("string"),
        keywords=keywords,
        digest=digest,
    )


def field_prompt(subtopic: Text, examples: Text) -> Column:
    """Build the prompt for the fields required to solve a subtopic's tickets and the provider of each."""
    return render_template(_FIELDS_TEMPLATE, subtopic=subtopic, examples=examples)


def reply_prompt(user_fields: Column | str, transcript: Text) -> Column:
    """Build the prompt for the next reply in a chat."""
    return render_template(
        _REPLY_TEMPLATE, fields=array_join(user_fields, ", "), transcript=transcript
    )


def notes_prompt(user_fields: Column | str, transcript: Text) -> Column:
    """Build the prompt that extracts case notes from one chunk of a long chat."""
    return render_template(
        _NOTES_TEMPLATE, fields=array_join(user_fields, ", "), transcript=transcript
    )


def reply_prompt_text(user_fields: list[str], transcript: str) -> str:
    """Render `reply_prompt` as a string for a single turn, whose fields are only known during chat replay."""
    return Template(_REPLY_TEMPLATE).substitute(
        fields=", ".join(user_fields), transcript=transcript
    )


def notes_prompt_text(user_fields: list[str], transcript: str) -> str:
    """Render `notes_prompt` as a string for a single chunk during chat replay."""
    return Template(_NOTES_TEMPLATE).substitute(
        fields=", ".join(user_fields), transcript=transcript
    )


def rating_prompt(
    description: Text, category: Text, instruction: str = RATING_INSTRUCTION
) -> Column:
    """Build the priority prompt. Fine-tuning and zero-shot rating share it, so a tuned model works for both."""
    category = or_default(category, "None")
    return render_template(
        _RATING_TEMPLATE,
        instruction=lit(instruction),
        description=description,
        category=category,
    )
