"""Vocabulary of the three registers: graph properties and items, ignored keys and rule lists.

Operators take these values as arguments; only the jobs in ``concordat.plans`` pass them in.
"""

# Graph properties holding the other systems' keys.
P_WIAG_ID = "P601"
P_GSN = "P472"
P_INSTITUTION_NUMBER = "P471"

# Typing in the graph: instance of, subclass of, and the classes used here.
P_INSTANCE_OF = "P2"
P_SUBCLASS_OF = "P3"
Q_HUMAN = "Q7"
Q_DIOCESE = "Q164535"
Q_INSTITUTION_ROLE = "Q257052"
Q_ROLE = "Q37073"

# Constants written on new graph items: the project item and "male".
Q_PROJECT = "Q153178"
Q_MALE = "Q18"

# Office statement: office property and the source reference property.
P_OFFICE = "P165"
S_SOURCE = "S601"
P_INSTITUTION = "P267"
P_EXTERNAL_OFFICE_ID = "P1100"

# Authorities of the person and office database's external identifier table.
AUTHORITY_GSN = 200
AUTHORITY_GRAPH = 42

# Placeholder GSNs shared by many register entries; never used to match.
IGNORED_GSNS = ("046-02872-001", "007-00413-001")

# Bishops' entries are maintained by hand in the graph; their IDs are never backfilled.
PROTECTED_ID_PREFIX = "WIAG-Pers-EPISCGatz"

# Role groups that need no institution (curial offices).
UNBOUND_GROUPS = ("Kurienamt", "Papst", "Kardinal")
# Role groups whose offices belong to a diocese.
DIOCESE_GROUPS = ("Oberstes Leitungsamt Diözese", "Leitungsamt Diözese", "Bischöfliches Hilfspersonal")
# The one diocesan role that needs no diocese item.
DIOCESE_EXCEPTION_ROLE = "Erzbischöflicher Prokurator"
# Roles known to need a diocese although their group does not say so.
ROLES_NEEDING_DIOCESE = ("Archipresbyter", "Propst und Archidiakon")
# Applicants: not offices, never exported.
APPLICANT_ROLES = ("Vikariatsbewerber", "Kanonikatsbewerber", "Domherr, Anwärter")

# Rank of a role group when choosing the offices that describe a person; any other group ranks 4.
GROUP_RANK = {"Q648236": 0, "Q648232": 1, "Q648226": 2, "Q648233": 3}
OTHER_GROUP_RANK = 4

# Role groups written as group statements on new persons.
EXPORTED_GROUPS = (
    "Q254893", "Q385344", "Q648226", "Q648227", "Q648228", "Q648229", "Q648230",
    "Q648232", "Q648233", "Q648234", "Q648235", "Q648236", "Q648239",
)
# Groups counted before an import: the exported ones plus one ranked-only group.
COUNTED_GROUPS = EXPORTED_GROUPS + ("Q648240",)

# Corpora of public person IDs, highest priority first.
CORPUS_PRIORITY = ("epc", "can", "dreg-can")

# Institution-role matching: cardinals are one fixed item; an archbishop of Salzburg is one item.
CARDINAL_ROLE = "Kardinal"
Q_CARDINAL = "Q254893"
SALZBURG_ARCHBISHOP = ("Erzbischof", "Salzburg", "Q172567")
# Diocese prefixes removed before searching a place, and the roles that keep them.
DIOCESE_PREFIXES = ("Bistum ", "Erzbistum ", "Patriarchat ")
ROLES_KEEPING_PREFIX = ("Archidiakon", "Koadjutor")
# Prince-bishops of these places are searched as bishops.
PRINCE_BISHOP_PLACES = ("Passau", "Straßburg")
# Diocese aliases from these catalogues are not names.
IGNORED_ALIAS_PREFIXES = ("BITECA", "BETA")

# Chapters: an institution whose name starts with this is a cathedral chapter.
CHAPTER_PREFIX = "Domstift "

# Change sets above this size are implausible for one run and need a look first.
PLAUSIBLE_CHANGES = 500

# Base of the graph's item pages, for review links.
GRAPH_ITEM_URL = "https://graph.example.org/wiki/Item:"
